SELECT original_language, count(*) AS n_rows FROM ${clean_metadata} GROUP BY original_language
