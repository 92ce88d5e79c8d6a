SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, CASE
    WHEN NOT EXISTS (FROM film_metadata WHERE id = movie_id) THEN 'unknown_film'
    WHEN NOT EXISTS (FROM film_metadata WHERE id = movie_id AND adult = 'False') THEN 'filtered_out'
    ELSE 'no_infobox'
END AS reason
FROM ratings ANTI JOIN ${build_catalog} ON movie_id = kaggle_id
WHERE movie_id IS NOT NULL
GROUP BY movie_id
