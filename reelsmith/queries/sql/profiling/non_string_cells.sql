SELECT
    record_pos,
    field,
    kind,
    CASE WHEN kind = 'list' THEN CAST(json_array_length(value) AS INT) END AS n_items,
    cell_text
FROM ${kept_cells}
WHERE field IN ('Box office', 'Budget', 'Release date', 'Running time') AND kind NOT IN ('string', 'null')
