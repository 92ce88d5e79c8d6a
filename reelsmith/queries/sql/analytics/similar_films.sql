WITH fans AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_fans
    FROM (SELECT DISTINCT user_id, movie_id FROM ${scored_ratings} WHERE rating >= 4)
),
pairs AS (
    SELECT
        a.movie_id,
        b.movie_id AS other_id,
        count(*) AS n_common,
        count(*) / (a.n_fans + b.n_fans - count(*)) AS similarity
    FROM fans AS a JOIN fans AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.n_fans, b.n_fans
    HAVING count(*) >= 3
)
SELECT
    movie_id,
    CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, n_common DESC, other_id) AS INT) AS place,
    other_id, n_common, similarity
FROM pairs
QUALIFY place <= 10
