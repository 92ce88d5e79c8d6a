-- Every rating line with its fields and whether it is good, bad or skipped.
WITH fields AS (
    SELECT
        file_id,
        line_no,
        regexp_replace(unnest(fields), '(?s)^"(.*)"$', '\1') AS field,
        generate_subscripts(fields, 1) AS place
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM rating_lines)
    WHERE line_text NOT IN ('', 'userId,movieId,rating,timestamp')
),
lines AS (
    SELECT file_id, line_no, list(value ORDER BY place) AS fields, count(*) = 4 AND bool_and(CASE
        WHEN value IS NULL THEN true
        WHEN place = 3 THEN regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')
        ELSE regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL
    END) AS is_good
    FROM (SELECT *, CASE WHEN field NOT IN ${missing_markers} THEN field END AS value FROM fields)
    GROUP BY file_id, line_no
)
SELECT
    file_id,
    line_no,
    line_text,
    fields,
    CASE is_good WHEN true THEN 'good' WHEN false THEN 'bad' ELSE 'skipped' END AS status
FROM rating_lines LEFT JOIN lines USING (file_id, line_no)
