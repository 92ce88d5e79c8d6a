WITH flags AS (
    SELECT 'adult' AS column_name, adult AS flag_value FROM film_metadata
    UNION ALL
    SELECT 'video', video FROM film_metadata WHERE adult = 'False'
)
SELECT *, count(*) AS n_rows, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, flag_value) AS place
FROM flags
WHERE flag_value IS NOT NULL
GROUP BY column_name, flag_value
