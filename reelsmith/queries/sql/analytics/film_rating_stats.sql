SELECT
    kaggle_id, title, count(rating) AS n_ratings, avg(rating) AS mean_rating, median(rating) AS median_rating,
    stddev_samp(rating) AS std_rating
FROM ${catalog_films} LEFT JOIN ${scored_ratings} ON movie_id = kaggle_id
GROUP BY kaggle_id, title
