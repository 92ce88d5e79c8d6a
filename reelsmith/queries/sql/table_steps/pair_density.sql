SELECT
    CAST(floor(coalesce(budget, 0) / 1e7) AS BIGINT) AS x_bin,
    CAST(floor(coalesce(revenue, 0) / 1e7) AS BIGINT) AS y_bin,
    count(*) AS n_pairs
FROM ${clean_metadata}
GROUP BY ALL
