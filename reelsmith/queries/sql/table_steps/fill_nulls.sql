SELECT record_pos, coalesce(COLUMNS('^(box_office|budget|running_time)$'), 0) FROM ${clean_infoboxes}
