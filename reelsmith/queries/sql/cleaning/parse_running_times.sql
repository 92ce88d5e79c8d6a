WITH found AS (
    SELECT record_pos, regexp_extract(
        regexp_replace(cell_text, '[\t-\r\x{85}\pZ]', ' ', 'g'),
        '(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m',
        ['hours', 'minutes', 'plain']
    ) AS part
    FROM ${field_cells}
    WHERE field = 'Running time' AND cell_text IS NOT NULL
),
parts AS (
    SELECT
        record_pos,
        coalesce(TRY_CAST(part.hours AS DOUBLE), 0) AS hour_part,
        coalesce(TRY_CAST(part.minutes AS DOUBLE), 0) AS minute_part,
        coalesce(TRY_CAST(part.plain AS DOUBLE), 0) AS plain_minutes
    FROM found
)
SELECT
    record_pos, hour_part, minute_part, plain_minutes,
    if(plain_minutes = 0, 60 * hour_part + minute_part, plain_minutes) AS running_time
FROM infoboxes LEFT JOIN parts USING (record_pos)
