SELECT record_pos, duration_text AS text, regexp_matches(text, '^\d+[\t-\r\x{85}\pZ]*[hH]') AS result
FROM ${free_texts}
