-- Each infobox's texts for the fields that are parsed.
SELECT
    record_pos,
    max(cell_text) FILTER (field = 'Budget') AS budget_text,
    max(cell_text) FILTER (field = 'Release date') AS release_text,
    max(cell_text) FILTER (field = 'Running time') AS duration_text
FROM infoboxes LEFT JOIN ${field_cells} USING (record_pos)
GROUP BY record_pos
