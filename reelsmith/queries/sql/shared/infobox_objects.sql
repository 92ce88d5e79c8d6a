-- The infoboxes that are JSON objects.
SELECT * FROM infoboxes WHERE CASE WHEN json_valid(infobox) THEN json_type(infobox) = 'OBJECT' END
