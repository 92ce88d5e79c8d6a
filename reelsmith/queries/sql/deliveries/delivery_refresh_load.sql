WITH both_crawls AS (
    SELECT row_number() OVER (ORDER BY page_origin DESC, record_pos) AS record_pos, infobox, page_origin
    FROM (
        SELECT record_pos, infobox, 'delivery' AS page_origin FROM ${delivered_infoboxes}
        UNION ALL SELECT record_pos, infobox, 'base' FROM infoboxes
    )
),
delivered AS ${delivered_metadata},
delivered_ids AS (
    WITH film_metadata AS (SELECT * REPLACE ('False' AS adult) FROM delivered)
    SELECT row_pos, as_whole AS id FROM ${metadata_values} WHERE column_name = 'id'
),
winners AS (
    FROM (
        SELECT delivered.* EXCLUDE id, delivered_ids.id, 'delivery' AS metadata_origin
        FROM delivered JOIN delivered_ids USING (row_pos)
        UNION ALL BY NAME SELECT *, 'base' AS metadata_origin FROM film_metadata
    )
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY metadata_origin DESC, row_pos DESC) = 1
),
all_ratings AS (SELECT movie_id FROM ratings UNION ALL SELECT movie_id FROM ${read_rating_lines})
FROM (
    WITH infoboxes AS (SELECT record_pos, infobox FROM both_crawls),
    film_metadata AS (SELECT * EXCLUDE metadata_origin REPLACE (id AS row_pos) FROM winners),
    ratings AS (FROM all_ratings),
    pages AS (SELECT imdb_id, page_origin FROM ${select_film_records} JOIN both_crawls USING (record_pos))
    SELECT
        kaggle_id, film.imdb_id, title, wikipedia_url, runtime, budget, revenue, release_date, vote_count, director,
        writers, page_origin, metadata_origin, stored_ratings
    FROM ${loaded_movies} AS film
    JOIN pages ON pages.imdb_id IS NOT DISTINCT FROM film.imdb_id
    JOIN (SELECT id, metadata_origin FROM winners) ON id = kaggle_id
)
