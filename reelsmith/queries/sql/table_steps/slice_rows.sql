SELECT record_pos, box_office FROM ${clean_infoboxes} ORDER BY record_pos LIMIT 10 OFFSET 15
