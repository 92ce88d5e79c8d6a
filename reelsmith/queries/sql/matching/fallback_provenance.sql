SELECT row_pos, measure, imdb_id, if(y = 0, x, y) AS final_value, CASE
    WHEN y <> 0 THEN 'metadata'
    WHEN y = 0 AND x <> 0 THEN 'infobox'
    WHEN y IS NULL AND x <> 0 THEN 'unused_backup'
    ELSE 'unknown'
END AS origin
FROM ${competing_values}
