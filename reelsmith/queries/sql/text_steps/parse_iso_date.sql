WITH film_metadata AS (SELECT * REPLACE ('False' AS adult) FROM metadata_updates)
SELECT row_pos, release_date AS text, as_date AS result
FROM film_metadata LEFT JOIN (FROM ${metadata_values} WHERE column_name = 'release_date') USING (row_pos)
