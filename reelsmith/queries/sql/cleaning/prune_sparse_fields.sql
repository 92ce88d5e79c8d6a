WITH kept AS ${select_film_records},
cells AS (
    SELECT record_pos, field, kind <> 'null' AS filled
    FROM ${field_cells}
    WHERE field NOT IN ('alt_titles', 'imdb_id')
    UNION ALL
    SELECT record_pos, 'alt_titles', bool_or(key IN ${alternate_title_keys}) FROM ${infobox_cells} GROUP BY record_pos
    UNION ALL
    SELECT record_pos, 'imdb_id', imdb_id IS NOT NULL FROM kept
),
counts AS (
    SELECT field, (SELECT count(*) FROM kept) AS n_rows, count(*) FILTER (filled) AS n_filled
    FROM cells SEMI JOIN kept USING (record_pos)
    GROUP BY field
)
SELECT field, n_rows, n_rows - n_filled AS n_null, 10 * n_null < 9 * n_rows AS kept FROM counts
