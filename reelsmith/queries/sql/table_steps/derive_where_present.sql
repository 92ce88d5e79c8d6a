SELECT record_pos, if(len(director) = 0, '', array_to_string(director, ', ')) AS byline FROM ${clean_infoboxes}
