FROM rating_lines ORDER BY file_id DESC, line_no DESC LIMIT 5
