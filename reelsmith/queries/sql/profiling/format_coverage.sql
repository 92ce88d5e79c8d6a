-- As in money_cells, a tab marks the space before a scale word.
WITH texts AS (
    SELECT field, regexp_replace(
        regexp_replace(regexp_replace(cell_text, '\n$', ''), '[\t-\r\x{85}\pZ]', ' ', 'g'),
        '(?i) ([mb]illion)', chr(9) || '\1', 'g'
    ) AS text
    FROM ${kept_cells}
),
formats AS (
    SELECT unnest(fields) AS field, format_name, pattern
    FROM (VALUES
        (['Box office', 'Budget'], 'scaled_strict', '\$\d+\.?\d*\s*[mb]illion'),
        (['Box office', 'Budget'], 'grouped_strict', '\$\d{1,3}(?:,\d{3})+'),
        (['Box office', 'Budget'], 'scaled', '\$\s*\d+\.?\d*\s*[mb]illi?on'),
        (['Box office', 'Budget'], 'grouped', '\$\s*\d{1,3}(?:[,.]\d{3})+(?:[^\t]|$)'),
        (['Running time'], 'minutes_only', '^\d*\s*minutes$'),
        (['Running time'], 'minutes_start', '^\d*\s*m')
    ) AS known (fields, format_name, pattern)
)
SELECT
    field,
    format_name,
    count(text) AS n_values,
    count(*) FILTER (regexp_matches(text, '(?i)' || pattern)) AS n_matched
FROM formats LEFT JOIN texts USING (field)
GROUP BY field, format_name
