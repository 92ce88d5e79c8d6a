SELECT record_pos, field, cell_text
FROM ${money_cells} SEMI JOIN ${select_film_records} USING (record_pos)
WHERE has_known_form IS NOT TRUE
UNION ALL
SELECT record_pos, field, cell_text
FROM ${kept_cells}
WHERE field = 'Running time' AND NOT regexp_matches(cell_text, '^\d*[\t-\r\x{85}\pZ]*[mM]')
