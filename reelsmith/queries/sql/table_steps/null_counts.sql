WITH counts AS (SELECT count(COLUMNS(*)), count(*) AS n_rows FROM ${clean_infoboxes})
SELECT column_name, n_filled, n_rows - n_filled AS n_null
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE n_rows) INTO NAME column_name VALUE n_filled)
