-- DuckDB's edit distance counts bytes, so each possible place of one edit is tried instead.
WITH titles AS (
    SELECT record_pos, NULL AS row_pos, imdb_id, title, release_date
    FROM ${infobox_pages} JOIN ${parse_release_dates} USING (record_pos)
    WHERE has_director AND NOT has_episodes AND imdb_id IS NULL
    UNION ALL
    SELECT NULL, row_pos, imdb_id, title, release_date FROM ${clean_metadata}
),
normalized AS (
    SELECT *, CAST(year(release_date) AS INT) AS release_year, regexp_replace(regexp_replace(regexp_replace(
        translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        ' \(film\)$', ''), '^the ', ''), '[^a-z0-9\x{80}-\x{10FFFF}]', '', 'g') AS text
    FROM titles
)
SELECT page.record_pos, meta.row_pos, meta.imdb_id, release_year, CAST(page.text <> meta.text AS INT) AS distance
FROM (FROM normalized WHERE record_pos IS NOT NULL AND text <> '') AS page
JOIN (FROM normalized WHERE row_pos IS NOT NULL AND text <> '') AS meta USING (release_year)
WHERE list_bool_or([
    left(page.text, n) = left(meta.text, n) AND (
        substr(page.text, n + 2) IN (substr(meta.text, n + 1), substr(meta.text, n + 2))
        OR substr(page.text, n + 1) = substr(meta.text, n + 2)
    )
    FOR n IN range(length(page.text) + 1)
])
