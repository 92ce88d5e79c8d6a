WITH infoboxes AS ${delivered_infoboxes},
film_metadata AS ${delivered_metadata},
ratings AS ${read_rating_lines}
SELECT
    imdb_id, kaggle_id, title, wikipedia_url, runtime, budget, revenue, release_date, overview, director, writers,
    stored_ratings
FROM ${loaded_movies}
