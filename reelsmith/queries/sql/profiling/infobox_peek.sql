WITH placed AS (SELECT row_number() OVER (ORDER BY record_pos) - 1 AS place, * FROM infoboxes)
SELECT 'head' AS section, * FROM placed WHERE place < 5
UNION ALL
SELECT 'middle', * FROM placed WHERE place BETWEEN 3600 AND 3604
UNION ALL
SELECT 'tail', * FROM placed WHERE place >= (SELECT count(*) - 5 FROM placed)
