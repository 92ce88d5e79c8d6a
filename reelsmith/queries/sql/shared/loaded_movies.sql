-- What a full load stores as movies, with the number of rating rows it stores for each.
SELECT *, (SELECT count(*) FROM ratings WHERE movie_id = kaggle_id) AS stored_ratings FROM ${build_catalog}
