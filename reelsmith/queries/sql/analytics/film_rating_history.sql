SELECT
    movie_id,
    month_start,
    count(*) AS n_ratings,
    avg(rating) AS mean_rating,
    CAST(sum(count(*)) OVER so_far AS BIGINT) AS n_so_far,
    sum(sum(rating)) OVER so_far / sum(count(*)) OVER so_far AS mean_so_far
FROM (
    SELECT *, CAST(date_trunc('month', make_timestamp(rated_at * 1000000)) AS DATE) AS month_start FROM ${valid_ratings}
)
GROUP BY movie_id, month_start
WINDOW so_far AS (PARTITION BY movie_id ORDER BY month_start)
