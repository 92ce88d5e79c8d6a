WITH findings AS (
    SELECT {n_distinct: count(DISTINCT COLUMNS(*)), n_null: count(*) - count(COLUMNS(*))}
    FROM (SELECT * EXCLUDE pair, pair.video FROM ${catalog_rows})
)
SELECT column_name, found.n_distinct + sign(found.n_null) = 1 AS is_constant, found.n_null
FROM (UNPIVOT findings ON COLUMNS(*) INTO NAME column_name VALUE found)
