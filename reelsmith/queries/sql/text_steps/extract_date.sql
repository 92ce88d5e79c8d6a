SELECT record_pos, release_text AS text, date_text AS result
FROM ${free_texts} JOIN ${parse_release_dates} USING (record_pos)
