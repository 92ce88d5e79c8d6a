-- The fields of every CSV record, the header being record -1. A file is read as fields with their ends.
WITH tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (
        SELECT file_id, regexp_extract_all(file_text || chr(10), '("([^"]|"")*"|[^,\n]*?)(,|\r?\n)') AS tokens
        FROM metadata_files
    )
),
fields AS (
    SELECT
        file_id,
        place,
        regexp_replace(token, '(,|\r?\n)$', '') AS field,
        count(*) FILTER (token LIKE '%' || chr(10))
            OVER (PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens
)
SELECT
    file_id,
    row_number() OVER (PARTITION BY file_id ORDER BY line) - 2 AS record_no,
    list(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) ORDER BY place) AS fields
FROM fields
GROUP BY file_id, line
HAVING list(field) <> ['']
