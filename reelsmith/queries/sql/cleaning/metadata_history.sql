WITH last_of_day AS (
    FROM metadata_updates
    WHERE id IS NOT NULL AND exported_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, CAST(exported_at AS DATE) ORDER BY exported_at DESC, row_pos DESC) = 1
),
film_metadata AS (SELECT * EXCLUDE exported_at REPLACE ('False' AS adult) FROM last_of_day),
days AS (
    SELECT row_pos, CAST(exported_at AS DATE) AS valid_from, coalesce(adult = 'False', false) AS listed FROM last_of_day
),
changes AS (
    SELECT *, (listed, imdb_id, title, runtime, budget, revenue, release_date) AS state
    FROM ${clean_metadata} JOIN days USING (row_pos)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY valid_from)
)
SELECT
    id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
    listed, imdb_id, title, runtime, budget, revenue, release_date
FROM changes
