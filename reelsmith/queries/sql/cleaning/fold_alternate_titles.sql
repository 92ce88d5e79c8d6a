SELECT record_pos, key AS alt_key, cell_list AS titles FROM ${infobox_cells} WHERE key IN ${alternate_title_keys}
