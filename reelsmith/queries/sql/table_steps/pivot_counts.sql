WITH swapped AS (SELECT movie_id AS user_id, user_id AS movie_id, rating, rated_at FROM ratings)
SELECT * RENAME (movie_id AS user_id) FROM (WITH ratings AS (FROM swapped) FROM ${rating_counts_pivot})
