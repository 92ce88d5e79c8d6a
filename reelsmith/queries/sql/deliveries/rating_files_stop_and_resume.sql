SELECT *, if(file_id >= (SELECT min(file_id) FROM ${judged_rating_lines} WHERE status = 'bad'), 2, 1) AS run_no
FROM ${read_rating_lines}
