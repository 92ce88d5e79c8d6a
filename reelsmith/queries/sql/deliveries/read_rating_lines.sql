SELECT
    file_id,
    line_no,
    TRY_CAST(fields[1] AS BIGINT) AS user_id,
    TRY_CAST(fields[2] AS BIGINT) AS movie_id,
    TRY_CAST(fields[3] AS DOUBLE) AS rating,
    TRY_CAST(fields[4] AS BIGINT) AS rated_at
FROM ${judged_rating_lines}
WHERE status = 'good'
