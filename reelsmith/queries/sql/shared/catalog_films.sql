-- One catalog row per film id: that of its last metadata row.
SELECT * EXCLUDE pair
FROM ${catalog_rows}
WHERE kaggle_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kaggle_id ORDER BY pair.row_pos DESC) = 1
