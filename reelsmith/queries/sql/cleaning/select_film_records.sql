SELECT record_pos, imdb_id, url, title, count(*) OVER same_film AS n_records
FROM ${film_pages}
WINDOW same_film AS (PARTITION BY imdb_id)
QUALIFY record_pos = min(record_pos) OVER same_film
