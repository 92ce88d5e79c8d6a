SELECT
    *,
    make_timestamp(1000000 * CASE WHEN rated_at BETWEEN -9223372036 AND 9223372036 THEN rated_at END) AS rated_time
FROM ratings
