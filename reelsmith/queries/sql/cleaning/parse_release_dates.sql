WITH found AS (
    SELECT record_pos, nullif(regexp_extract(cell_text, replace(replace(
        'MONTH_[123]\d,_\d{4}|\d{4}.[01]\d.[123]\d|MONTH_\d{4}|\d{4}',
        'MONTH', '(?:January|February|March|April|May|June|July|August|September|October|November|December)'),
        '_', '[\t-\r\x{85}\pZ]')), '') AS date_text
    FROM ${field_cells}
    WHERE field = 'Release date'
),
parsed AS (
    SELECT *, CAST(try_strptime(
        CASE
            WHEN regexp_full_match(date_text, '\d{4}.\d\d.\d\d')
                THEN concat_ws('-', date_text[1:4], date_text[6:7], date_text[9:10])
            ELSE regexp_replace(date_text, '[^A-Za-z0-9,]', ' ', 'g')
        END,
        ['%Y-%m-%d', '%B %d, %Y', '%B %Y', '%Y']
    ) AS DATE) AS day
    FROM found
)
SELECT record_pos, date_text, CASE WHEN day BETWEEN '1677-09-22' AND '2262-04-11' THEN day END AS release_date
FROM infoboxes LEFT JOIN parsed USING (record_pos)
