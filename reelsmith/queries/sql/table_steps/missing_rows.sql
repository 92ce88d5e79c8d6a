FROM film_metadata WHERE imdb_id IS NULL OR imdb_id = ''
