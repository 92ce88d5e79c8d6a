-- Every money text with its amount. DuckDB has no lookahead, so the character after a match is
-- matched too, and the space before a scale word is first turned into a tab to tell it apart.
WITH collapsed AS (
    SELECT *, regexp_replace(cell_text, '\$.*[-—–]([^a-z]|$)', '$\1', 'g') AS upper_end
    FROM ${field_cells}
    WHERE field IN ('Box office', 'Budget') AND cell_text IS NOT NULL
),
spaced AS (SELECT *, regexp_replace(upper_end, '[\t-\r\x{85}\pZ]', ' ', 'g') AS text FROM collapsed),
found AS (
    SELECT *, [
        regexp_extract(
            regexp_replace(version, '(?i) ([mb]illion)', chr(9) || '\1', 'g'),
            '(?i)\$\s*(\d+\.?\d*)\s*([mb])illi?on|\$\s*(\d{1,3}(?:[,.]\d{3})+)(?:[^\t]|$)',
            ['scaled', 'scale', 'grouped']
        )
        FOR version IN [text, regexp_replace(text, '\[\d+\] *', '', 'g')]
    ] AS matches, matches[if(field = 'Budget', 2, 1)] AS used
    FROM spaced
)
SELECT
    record_pos,
    field,
    cell_text,
    upper_end,
    matches[1].scaled <> '' OR matches[1].grouped <> '' AS has_known_form,
    coalesce(
        TRY_CAST(used.scaled AS DOUBLE) * if(lower(used.scale) = 'm', 1e6, 1e9),
        TRY_CAST(replace(used.grouped, ',', '') AS DOUBLE)
    ) AS amount
FROM found
