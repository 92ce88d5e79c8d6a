SELECT record_pos, budget_text AS text, regexp_replace(text, '\$.*[-—–]([^a-z]|$)', '$\1', 'g') AS result
FROM ${free_texts}
