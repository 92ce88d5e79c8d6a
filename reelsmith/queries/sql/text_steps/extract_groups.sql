WITH found AS (
    SELECT record_pos, duration_text AS text, unnest(regexp_extract(
        regexp_replace(duration_text, '[\t-\r\x{85}\pZ]', ' ', 'g'),
        '(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m',
        ['hour_part', 'minute_part', 'plain_minutes']
    ))
    FROM ${free_texts}
)
SELECT record_pos, text, nullif(COLUMNS(* EXCLUDE (record_pos, text)), '') FROM found
