SELECT CAST(value AS VARCHAR) AS cell, count(*) AS n_rows
FROM infoboxes LEFT JOIN (FROM ${field_cells} WHERE field = 'Country' AND kind <> 'null') USING (record_pos)
GROUP BY ALL
