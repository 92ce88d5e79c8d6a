WITH outcomes AS (
    SELECT record_pos, field, amount IS NULL AS lost FROM ${money_cells}
    UNION ALL
    SELECT record_pos, 'Release date', release_date IS NULL FROM ${parse_release_dates}
    UNION ALL
    SELECT record_pos, 'Running time', running_time = 0 FROM ${parse_running_times}
),
texts AS (
    SELECT *, count(*) OVER (PARTITION BY field) AS n_texts
    FROM ${field_cells} JOIN outcomes USING (record_pos, field)
    WHERE cell_text IS NOT NULL
)
SELECT
    field,
    regexp_replace(regexp_replace(cell_text, '[A-Za-z]+', 'a', 'g'), '[0-9]+', '9', 'g') AS shape,
    count(*) AS n_cells,
    arg_min(cell_text, record_pos) AS example,
    count(*) / max(n_texts) AS loss_share
FROM texts
WHERE lost
GROUP BY field, shape
