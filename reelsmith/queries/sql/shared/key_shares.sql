-- How many records have each raw key, and what share of all records that is.
SELECT key AS source_key, count(*) AS n, count(*) / (SELECT count(*) FROM ${infobox_objects}) AS share
FROM ${infobox_cells}
GROUP BY key
