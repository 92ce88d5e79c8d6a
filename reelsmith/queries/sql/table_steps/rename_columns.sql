SELECT user_id AS "userId", movie_id AS "movieId", rating, rated_at AS "timestamp" FROM ratings
