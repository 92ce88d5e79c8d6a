SELECT 'movies' AS table_name, count(*) AS n_rows FROM ${catalog_rows} WHERE NOT pair.is_bad
