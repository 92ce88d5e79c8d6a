WITH base AS (
    FROM film_metadata WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_pos DESC) = 1
),
winners AS (
    SELECT *, if(id IN (SELECT id FROM base), 'updated', 'inserted') AS origin FROM ${latest_updates}
    UNION ALL BY NAME
    SELECT *, 'base' AS origin FROM base ANTI JOIN metadata_updates USING (id)
)
SELECT id, cleaned.* EXCLUDE (id, row_pos), exported_at, origin
FROM (
    WITH film_metadata AS (SELECT id AS row_pos, * EXCLUDE (row_pos, exported_at, origin) FROM winners)
    FROM ${clean_metadata}
) AS cleaned
JOIN winners USING (id)
