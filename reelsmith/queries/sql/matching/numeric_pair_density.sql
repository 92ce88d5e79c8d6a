WITH pairs AS ${competing_values},
points AS (
    SELECT measure, x, y, CASE measure WHEN 'runtime' THEN 1e1 WHEN 'budget' THEN 1e7 ELSE 1e8 END AS width FROM pairs
    UNION ALL
    SELECT 'revenue_zoom', x, y, 1e7 FROM pairs WHERE measure = 'revenue' AND x < 1e9
)
SELECT
    measure,
    CAST(floor(round(coalesce(x, 0)) / width) AS BIGINT) AS x_bin,
    CAST(floor(round(coalesce(y, 0)) / width) AS BIGINT) AS y_bin,
    count(*) AS n_pairs
FROM points
GROUP BY ALL
