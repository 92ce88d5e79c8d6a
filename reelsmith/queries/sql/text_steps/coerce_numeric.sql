WITH film_metadata AS (SELECT * REPLACE ('False' AS adult) FROM metadata_updates)
SELECT row_pos, budget AS text, as_number AS result
FROM film_metadata LEFT JOIN (FROM ${metadata_values} WHERE column_name = 'budget') USING (row_pos)
