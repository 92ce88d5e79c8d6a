WITH first_halves AS (
    FROM film_metadata
    WHERE adult IN ('True', 'False') AND coalesce(
        popularity, production_companies, production_countries, release_date, revenue, runtime,
        spoken_languages, tagline, title, video, vote_average, vote_count
    ) IS NULL
    QUALIFY count(*) OVER (PARTITION BY original_title) = 1
),
second_halves AS (
    SELECT
        row_pos, adult AS overview, belongs_to_collection AS popularity, budget AS production_companies,
        genres AS production_countries, CAST(id AS VARCHAR) AS release_date, imdb_id AS revenue,
        original_language AS runtime, original_title AS spoken_languages, raw.overview AS tagline,
        raw.popularity AS title, raw.production_companies AS video, raw.production_countries AS vote_average,
        raw.release_date AS vote_count
    FROM ${corrupt_metadata_rows} AS raw
    WHERE raw.production_companies IN ('True', 'False')
    QUALIFY count(*) OVER (PARTITION BY raw.popularity) = 1
)
SELECT
    head.row_pos, tail.row_pos AS second_row_pos, adult, belongs_to_collection, budget, genres, id, imdb_id,
    original_language, original_title, concat_ws(chr(10), head.overview, tail.overview) AS overview,
    tail.* EXCLUDE (row_pos, overview)
FROM first_halves AS head JOIN second_halves AS tail ON head.original_title = tail.title
WHERE tail.title NOT IN ${missing_markers}
