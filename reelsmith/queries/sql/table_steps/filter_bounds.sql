SELECT row_pos, box_office, revenue FROM ${join_sources} WHERE revenue > 0 AND box_office < 1e9
