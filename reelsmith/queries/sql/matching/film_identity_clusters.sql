WITH RECURSIVE films AS MATERIALIZED ${film_pages},
keys AS (SELECT record_pos, unnest(['id ' || imdb_id, 'url ' || nullif(url, '')]) AS key FROM films),
ties AS (SELECT record_pos AS a, min(record_pos) OVER (PARTITION BY key) AS b FROM keys WHERE key IS NOT NULL),
links AS MATERIALIZED (SELECT a, b FROM ties UNION SELECT b, a FROM ties),
reached (record_pos, origin) AS (
    SELECT record_pos, record_pos FROM films
    UNION
    SELECT b, origin FROM reached JOIN links ON a = record_pos WHERE origin < b
),
clusters AS (SELECT record_pos, min(origin) AS cluster_id FROM reached GROUP BY record_pos)
SELECT
    record_pos,
    imdb_id,
    cluster_id,
    count(*) OVER members AS n_records,
    count(DISTINCT imdb_id) OVER members AS n_ids
FROM films JOIN clusters USING (record_pos)
WINDOW members AS (PARTITION BY cluster_id)
