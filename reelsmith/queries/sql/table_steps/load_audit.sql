SELECT
    exported_at,
    row_number() OVER so_far - 1 AS chunk_no,
    count(*) AS n_rows,
    CAST(sum(count(*)) OVER so_far - count(*) AS BIGINT) AS rows_from,
    CAST(sum(count(*)) OVER so_far AS BIGINT) AS rows_to
FROM metadata_updates
GROUP BY exported_at
WINDOW so_far AS (ORDER BY exported_at NULLS FIRST)
