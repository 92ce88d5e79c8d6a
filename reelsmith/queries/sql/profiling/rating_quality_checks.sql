WITH totals AS (
    SELECT
        count(*) - count(user_id) AS null_user,
        count(*) - count(movie_id) AS null_film,
        count(*) - count(rating) AS null_rating,
        count(*) - count(rated_at) AS null_time,
        count(*) FILTER (rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) AS off_scale,
        count(*) FILTER (rated_at NOT BETWEEN 1 AND 9223372036) AS odd_time,
        count(*) - count(DISTINCT (user_id, movie_id, rating, rated_at)) AS exact_repeat,
        count(*) FILTER (has_ids) - count(DISTINCT (user_id, movie_id)) FILTER (has_ids) AS repeated_pair,
        count(*) AS n_rows
    FROM (SELECT *, user_id IS NOT NULL AND movie_id IS NOT NULL AS has_ids FROM ratings)
)
SELECT check_name, n_failed, n_rows
FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE n_rows) INTO NAME check_name VALUE n_failed)
