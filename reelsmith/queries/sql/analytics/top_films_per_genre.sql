WITH genres AS (
    SELECT DISTINCT kaggle_id, title, unnest(regexp_extract_all(genres, '''name'': ''([^'']+)''', 1)) AS genre
    FROM ${catalog_films}
)
SELECT
    genre,
    CAST(row_number() OVER (PARTITION BY genre ORDER BY avg(rating) DESC, count(*) DESC, kaggle_id) AS INT) AS place,
    kaggle_id, title, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM genres JOIN ${scored_ratings} ON movie_id = kaggle_id
GROUP BY genre, kaggle_id, title
HAVING count(*) >= 20
QUALIFY place <= 10
