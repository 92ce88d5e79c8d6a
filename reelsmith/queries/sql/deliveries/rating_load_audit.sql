WITH files AS (
    SELECT
        file_id,
        count(*) FILTER (status = 'good') AS n_rows,
        count(*) FILTER (status = 'bad') AS n_bad,
        count(*) FILTER (status = 'skipped') AS n_skipped
    FROM ${judged_rating_lines}
    GROUP BY file_id
)
SELECT
    file_id, row_number() OVER so_far - 1 AS chunk_no, n_rows, n_bad, n_skipped,
    CAST(sum(n_rows) OVER so_far - n_rows AS BIGINT) AS rows_from,
    CAST(sum(n_rows) OVER so_far AS BIGINT) AS rows_to
FROM files
WINDOW so_far AS (ORDER BY file_id)
