-- The records of the delivered files, in the shape of table infoboxes.
SELECT row_number() OVER (ORDER BY file_id, item_no) AS record_pos, infobox, file_id, item_no
FROM ${infobox_file_elements}
WHERE is_object
