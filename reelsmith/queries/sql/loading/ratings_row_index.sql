SELECT row_number() OVER (ORDER BY user_id, movie_id, rated_at, rating) - 1 AS row_index, * FROM ratings
