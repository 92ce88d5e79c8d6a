-- The winning row of each film among the later exports.
FROM metadata_updates
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC NULLS LAST, row_pos DESC) = 1
