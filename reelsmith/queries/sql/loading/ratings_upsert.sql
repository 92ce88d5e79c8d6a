WITH candidates AS (
    SELECT *, 'stored' AS origin FROM ratings
    UNION ALL
    SELECT user_id, movie_id, rating, rated_at, 'delivery' FROM ${read_rating_lines}
)
FROM (WITH ratings AS (FROM candidates) FROM ${valid_ratings})
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC, origin DESC) = 1
