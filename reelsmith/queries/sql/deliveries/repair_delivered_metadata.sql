WITH film_metadata AS ${delivered_metadata}
SELECT * EXCLUDE (row_pos, second_row_pos) FROM ${repair_broken_metadata}
