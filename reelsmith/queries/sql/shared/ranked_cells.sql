-- Every cell with the field that its key stands for, and the key that supplies that field.
WITH fields (field, keys) AS (
    VALUES
        ('Director', ['Directed by']),
        ('Writer(s)', ['Written by', 'Story by', 'Screenplay by', 'Screen story by', 'Adaptation by']),
        ('Country', ['Country of origin']),
        ('Distributor', ['Distributed by']),
        ('Editor(s)', ['Edited by']),
        ('Running time', ['Length']),
        ('Release date', ['Released', 'Release Date', 'Original release']),
        ('Composer(s)', ['Theme music composer', 'Music by']),
        ('Producer(s)', ['Producer', 'Produced by']),
        ('Production company(s)', ['Productioncompany ', 'Productioncompanies '])
),
synonyms AS (SELECT field AS target, unnest(keys) AS key, generate_subscripts(keys, 1) AS strength FROM fields)
SELECT
    cells.*,
    coalesce(target, key) AS field,
    first(key) OVER (PARTITION BY record_pos, coalesce(target, key) ORDER BY strength NULLS LAST) AS winning_key
FROM ${infobox_cells} AS cells LEFT JOIN synonyms USING (key)
