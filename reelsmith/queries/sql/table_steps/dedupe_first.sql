FROM ${clean_metadata} QUALIFY row_pos = min(row_pos) OVER (PARTITION BY imdb_id)
