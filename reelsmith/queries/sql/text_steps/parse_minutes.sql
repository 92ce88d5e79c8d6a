SELECT record_pos, duration_text AS text, running_time AS result
FROM ${free_texts} JOIN ${parse_running_times} USING (record_pos)
