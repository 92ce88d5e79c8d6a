WITH RECURSIVE ratios AS MATERIALIZED (
    SELECT measure, row_pos, ln(round(x) / round(y)) AS log_ratio
    FROM ${competing_values} WHERE round(x) > 0 AND round(y) > 0
),
passes AS (
    SELECT *, 0 AS round_no, false AS removed FROM ratios
    UNION ALL
    SELECT
        measure, row_pos, log_ratio, round_no + 1,
        min(log_ratio) OVER remaining < max(log_ratio) OVER remaining
            AND abs(log_ratio - avg(log_ratio) OVER remaining) > 4 * stddev_pop(log_ratio) OVER remaining
    FROM passes
    WHERE NOT removed AND round_no < 10
    WINDOW remaining AS (PARTITION BY measure)
)
SELECT measure, row_pos, log_ratio, round_no FROM passes WHERE removed
