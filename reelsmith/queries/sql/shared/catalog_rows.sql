-- The catalog, followed by what is known of the pair behind each row.
SELECT
    meta.imdb_id, id AS kaggle_id, meta.title, original_title, tagline, belongs_to_collection,
    url AS wikipedia_url, imdb_link,
    if(runtime = 0, running_time, runtime) AS runtime,
    if(meta.budget = 0, page.budget, meta.budget) AS budget,
    if(revenue = 0, box_office, revenue) AS revenue,
    meta.release_date, popularity, vote_average, vote_count, genres, original_language, overview,
    spoken_languages, country, production_companies, production_countries, distributor, producers, director,
    starring, cinematography, editors, writers, composers, based_on,
    {
        row_pos: row_pos,
        video: video,
        is_bad: coalesce(page.release_date > '1996-01-01' AND meta.release_date < '1965-01-01', false)
    } AS pair
FROM ${clean_infoboxes} AS page
JOIN ${clean_metadata} AS meta ON page.imdb_id IS NOT DISTINCT FROM meta.imdb_id
