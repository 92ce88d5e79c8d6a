SELECT
    record_pos,
    key AS lost_key,
    field,
    winning_key,
    cell_text AS lost_text,
    kind <> 'null' AND bool_or(key = winning_key AND kind = 'null') OVER (PARTITION BY record_pos, field) AS blanked
FROM ${ranked_cells}
QUALIFY key <> winning_key
