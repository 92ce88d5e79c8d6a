SELECT catalog.*, coalesce(COLUMNS('^rating_\d_\d$'), 0)
FROM ${build_catalog} AS catalog LEFT JOIN ${rating_counts_pivot} ON movie_id = kaggle_id
