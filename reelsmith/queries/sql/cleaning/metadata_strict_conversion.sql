WITH film_metadata AS (FROM metadata_updates WHERE adult = 'False'),
offences AS (
    SELECT row_pos, exported_at, CASE
        WHEN count(as_integer) FILTER (column_name = 'budget') = 0 THEN 'budget'
        WHEN bool_or(column_name = 'popularity' AND as_number IS NULL) THEN 'popularity'
        WHEN bool_or(column_name = 'release_date' AND as_date IS NULL) THEN 'release_date'
    END AS offence
    FROM film_metadata LEFT JOIN ${metadata_values} USING (row_pos)
    GROUP BY row_pos, exported_at
)
SELECT
    exported_at,
    count(*) AS n_rows,
    count(offence) AS n_offending,
    n_offending = 0 AS accepted,
    min(row_pos) FILTER (offence IS NOT NULL) AS first_row_pos,
    arg_min(offence, row_pos) FILTER (offence IS NOT NULL) AS first_column
FROM offences
GROUP BY exported_at
