WITH lists AS (
    SELECT
        kaggle_id,
        revenue,
        unnest(['director', 'writers', 'producers', 'starring']) AS credit,
        unnest([director, writers, producers, starring]) AS names
    FROM ${catalog_films}
),
credits AS (SELECT DISTINCT kaggle_id, revenue, credit, trim(unnest(names), ' ') AS person FROM lists),
scores AS (SELECT movie_id AS kaggle_id, count(*) AS n, sum(rating) AS points FROM ${scored_ratings} GROUP BY movie_id)
SELECT
    credit, person, count(*) AS n_films, sum(revenue) FILTER (revenue > 0) AS total_revenue,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS n_ratings, sum(points) / sum(n) AS mean_rating
FROM credits LEFT JOIN scores USING (kaggle_id)
WHERE person <> '' AND person NOT LIKE '(%'
GROUP BY credit, person
