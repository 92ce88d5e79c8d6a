SELECT record_pos, budget_text AS text, regexp_replace(text, '\[\d+\][\t-\r\x{85}\pZ]*', '', 'g') AS result
FROM ${free_texts}
