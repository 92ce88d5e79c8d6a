SELECT 'infoboxes' AS stage, count(*) AS n_rows FROM infoboxes
UNION ALL SELECT 'film_metadata', count(*) FROM film_metadata
UNION ALL SELECT 'ratings', count(*) FROM ratings
