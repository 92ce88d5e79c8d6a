SELECT
    record_pos,
    max(amount) FILTER (field = 'Box office') AS box_office,
    max(amount) FILTER (field = 'Budget') AS budget
FROM infoboxes LEFT JOIN ${money_cells} USING (record_pos)
GROUP BY record_pos
