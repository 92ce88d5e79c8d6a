SELECT user_id, count(movie_id) AS movie_id, count(*) FILTER (NOT isnan(rating)) AS rating, count(rated_at) AS rated_at
FROM ratings
WHERE user_id IS NOT NULL
GROUP BY user_id
