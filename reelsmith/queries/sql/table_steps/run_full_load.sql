SELECT unnest(['movies', 'movies_with_ratings']) AS table_name, count(*) AS n_rows FROM ${build_catalog}
UNION ALL
SELECT 'ratings', count(*) FROM ratings
