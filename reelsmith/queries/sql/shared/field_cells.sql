-- The cell of each field once synonyms are merged and alternate titles are taken out.
SELECT * FROM ${ranked_cells} WHERE key = winning_key AND key NOT IN ${alternate_title_keys}
