SELECT
    record_pos,
    max(text) FILTER (key = 'Release date') AS release_date,
    max(text) FILTER (key = 'Released') AS released,
    max(text) FILTER (key = 'Release Date') AS release_date_2,
    max(text) FILTER (key = 'Original release') AS original_release
FROM infoboxes
LEFT JOIN (SELECT *, CAST(value AS VARCHAR) AS text FROM ${infobox_cells} WHERE kind <> 'null') USING (record_pos)
GROUP BY record_pos
