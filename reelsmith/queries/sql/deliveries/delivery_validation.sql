WITH records AS (
    SELECT *, len(fields) <> len(first(fields) OVER (PARTITION BY file_id ORDER BY record_no)) AS misshapen
    FROM ${metadata_file_records}
),
files (source, file_id, refusal, n_records, n_suspect) AS (
    SELECT
        'infobox_files',
        file_id,
        any_value(if(CASE WHEN json_valid(file_text) THEN json_type(file_text) = 'ARRAY' END, NULL, 'unreadable')),
        count(*) FILTER (is_object),
        count(*) FILTER (NOT is_object)
    FROM infobox_files LEFT JOIN ${infobox_file_elements} USING (file_id)
    GROUP BY file_id
    UNION ALL
    SELECT
        'metadata_files',
        file_id,
        if(bool_or(record_no = -1 AND list_contains(fields, 'imdb_id')), NULL, 'missing_key'),
        count(*) FILTER (record_no >= 0),
        count(*) FILTER (misshapen)
    FROM metadata_files LEFT JOIN records USING (file_id)
    GROUP BY file_id
    UNION ALL
    SELECT 'rating_lines', file_id, NULL, n_rows, n_bad FROM ${rating_load_audit}
)
SELECT
    source,
    file_id,
    coalesce(refusal, CASE WHEN n_suspect > 0 THEN 'suspect' WHEN n_records = 0 THEN 'empty' ELSE 'ok' END) AS status,
    n_records,
    n_suspect
FROM files
