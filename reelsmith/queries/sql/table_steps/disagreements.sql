SELECT row_pos, title, original_title FROM ${clean_metadata} WHERE (title = original_title) IS NOT TRUE
