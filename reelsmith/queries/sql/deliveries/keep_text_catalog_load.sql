WITH infoboxes AS ${delivered_infoboxes},
film_metadata AS ${delivered_metadata},
as_text AS (
    SELECT DISTINCT column_name
    FROM ${metadata_values}
    WHERE CASE
        WHEN column_name IN ('id', 'vote_count') THEN as_whole IS NULL
        WHEN column_name = 'release_date' THEN as_date IS NULL
        ELSE as_number IS NULL
    END
)
SELECT
    typed.imdb_id, typed.title, wikipedia_url,
    if('id' IN (FROM as_text), NULL, typed.kaggle_id) AS kaggle_id,
    if('id' IN (FROM as_text), raw.id, NULL) AS kaggle_id_text,
    if('runtime' IN (FROM as_text), NULL, typed.runtime) AS runtime,
    if('runtime' IN (FROM as_text), raw.runtime, NULL) AS runtime_text,
    if('budget' IN (FROM as_text), NULL, typed.budget) AS budget,
    if('budget' IN (FROM as_text), raw.budget, NULL) AS budget_text,
    if('revenue' IN (FROM as_text), NULL, typed.revenue) AS revenue,
    if('revenue' IN (FROM as_text), raw.revenue, NULL) AS revenue_text,
    if('release_date' IN (FROM as_text), NULL, typed.release_date) AS release_date,
    if('release_date' IN (FROM as_text), raw.release_date, NULL) AS release_date_text,
    if('popularity' IN (FROM as_text), NULL, typed.popularity) AS popularity,
    if('popularity' IN (FROM as_text), raw.popularity, NULL) AS popularity_text,
    if('vote_average' IN (FROM as_text), NULL, typed.vote_average) AS vote_average,
    if('vote_average' IN (FROM as_text), raw.vote_average, NULL) AS vote_average_text,
    if('vote_count' IN (FROM as_text), NULL, typed.vote_count) AS vote_count,
    if('vote_count' IN (FROM as_text), raw.vote_count, NULL) AS vote_count_text
FROM ${catalog_rows} AS typed JOIN film_metadata AS raw ON raw.row_pos = pair.row_pos
