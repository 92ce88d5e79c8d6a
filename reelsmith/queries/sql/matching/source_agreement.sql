WITH whole AS (
    SELECT measure, x, y, coalesce(x > 0, false) AS has_x, coalesce(y > 0, false) AS has_y, has_x AND has_y AS has_both
    FROM (SELECT measure, round(x) AS x, round(y) AS y FROM ${competing_values})
)
SELECT
    measure,
    count(*) FILTER (has_both) AS n_both,
    count(*) FILTER (has_x AND NOT has_y) AS n_infobox_only,
    count(*) FILTER (has_y AND NOT has_x) AS n_metadata_only,
    count(*) FILTER (NOT has_x AND NOT has_y) AS n_neither,
    count(*) FILTER (has_both AND 20 * abs(x - y) <= y) AS n_close,
    median(x / y) FILTER (has_both) AS median_ratio,
    nullif(corr(x, y) FILTER (has_both), 'NaN') AS correlation
FROM (SELECT unnest(['runtime', 'budget', 'revenue']) AS measure) LEFT JOIN whole USING (measure)
GROUP BY measure
