FROM film_metadata ORDER BY row_pos LIMIT 5
