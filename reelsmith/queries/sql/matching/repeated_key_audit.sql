WITH cleaned AS ${clean_metadata},
keys (key_kind, key_value, pos, title) AS (
    SELECT 'infobox_imdb_id', imdb_id, record_pos, title FROM ${film_pages}
    UNION ALL
    SELECT 'metadata_imdb_id', imdb_id, row_pos, title FROM cleaned
    UNION ALL
    SELECT 'metadata_id', CAST(id AS VARCHAR), row_pos, title FROM cleaned
)
SELECT
    key_kind,
    key_value,
    count(*) AS n_rows,
    min(pos) AS first_pos,
    max(pos) AS last_pos,
    count(DISTINCT title) AS n_titles
FROM keys
WHERE key_value IS NOT NULL
GROUP BY key_kind, key_value
HAVING count(*) > 1
