WITH texts AS (
    SELECT
        row_pos,
        CASE WHEN COLUMNS(* EXCLUDE (row_pos, id)) NOT IN ${missing_markers} THEN COLUMNS(* EXCLUDE (row_pos, id)) END
    FROM film_metadata
    WHERE adult = 'False'
),
typed AS (
    SELECT
        row_pos,
        max(as_whole) FILTER (column_name = 'id') AS id,
        max(as_number) FILTER (column_name = 'budget') AS budget,
        max(as_number) FILTER (column_name = 'popularity') AS popularity,
        max(as_number) FILTER (column_name = 'revenue') AS revenue,
        max(as_number) FILTER (column_name = 'runtime') AS runtime,
        max(as_number) FILTER (column_name = 'vote_average') AS vote_average,
        max(as_whole) FILTER (column_name = 'vote_count') AS vote_count,
        max(as_date) FILTER (column_name = 'release_date') AS release_date
    FROM ${metadata_values}
    GROUP BY row_pos
)
SELECT
    row_pos, belongs_to_collection, typed.budget, genres, typed.id, imdb_id, original_language, original_title,
    overview, typed.popularity, production_companies, production_countries, typed.release_date, typed.revenue,
    typed.runtime, spoken_languages, tagline, title, coalesce(video = 'True', false) AS video,
    typed.vote_average, typed.vote_count
FROM texts LEFT JOIN typed USING (row_pos)
