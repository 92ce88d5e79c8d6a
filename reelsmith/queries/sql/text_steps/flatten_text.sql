SELECT record_pos, if(len(cell_list) = 0, '', array_to_string(cell_list, ', ')) AS text
FROM infoboxes LEFT JOIN (FROM ${field_cells} WHERE field = 'Starring') USING (record_pos)
