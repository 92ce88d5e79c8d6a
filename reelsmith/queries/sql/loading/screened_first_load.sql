SELECT * EXCLUDE pair, (SELECT count(*) FROM ratings WHERE movie_id = kaggle_id) AS stored_ratings
FROM ${catalog_rows}
WHERE NOT pair.is_bad
