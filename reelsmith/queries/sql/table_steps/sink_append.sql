FROM ratings UNION ALL SELECT user_id, movie_id, rating, rated_at FROM ${read_rating_lines}
