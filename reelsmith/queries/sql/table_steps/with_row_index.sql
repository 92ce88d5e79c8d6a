SELECT row_number() OVER (ORDER BY file_id, line_no) - 1 AS "index", * FROM ${read_rating_lines}
