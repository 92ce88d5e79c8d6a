WITH ratings AS (SELECT runtime AS rating FROM ${clean_metadata})
SELECT * RENAME (n_ratings AS n_values) FROM ${rating_histogram}
