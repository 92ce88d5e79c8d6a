WITH one_run AS (
    SELECT 'movies' AS table_name, count(*) AS n_rows, count(DISTINCT kaggle_id) AS n_films, count(budget) AS n_valued
    FROM ${build_catalog}
    UNION ALL
    SELECT 'ratings', count(*), count(DISTINCT movie_id), count(rating) FROM ratings
),
runs AS (
    SELECT *, if(table_name = 'ratings', run_no, 1) AS copies FROM (SELECT *, unnest([1, 2]) AS run_no FROM one_run)
)
SELECT run_no, table_name, copies * n_rows AS n_rows, n_films, copies * n_valued AS n_valued FROM runs
