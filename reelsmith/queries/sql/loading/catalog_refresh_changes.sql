WITH old AS (
    SELECT kaggle_id, imdb_id, title, runtime, budget, revenue, release_date FROM ${catalog_films}
),
new AS (
    SELECT
        id, meta.imdb_id, meta.title, if(runtime = 0, running_time, runtime),
        if(meta.budget = 0, page.budget, meta.budget), if(revenue = 0, box_office, revenue), meta.release_date
    FROM ${clean_infoboxes} AS page
    JOIN ${metadata_upsert} AS meta ON page.imdb_id IS NOT DISTINCT FROM meta.imdb_id
),
cells AS (
    SELECT
        side,
        kaggle_id,
        unnest(range(6)) AS place,
        unnest(['imdb_id', 'title', 'runtime', 'budget', 'revenue', 'release_date']) AS name,
        unnest([imdb_id, title, NULL, NULL, NULL, CAST(release_date AS VARCHAR)]) AS text,
        unnest([NULL, NULL, round(runtime), round(budget), round(revenue), NULL]) AS amount
    FROM (SELECT 'old' AS side, * FROM old UNION ALL SELECT 'new', * FROM new)
),
compared AS (
    SELECT
        kaggle_id,
        place,
        name,
        CASE WHEN a.side IS NULL THEN 'added' WHEN b.side IS NULL THEN 'removed' ELSE 'changed' END AS change,
        a.text IS DISTINCT FROM b.text OR a.amount IS DISTINCT FROM b.amount AS differs,
        (a.text IS NOT NULL AND b.text IS NULL) OR (a.amount <> 0 AND coalesce(b.amount, 0) = 0) AS lost
    FROM (FROM cells WHERE side = 'old') AS a
    FULL JOIN (FROM cells WHERE side = 'new') AS b USING (kaggle_id, place, name)
)
SELECT
    kaggle_id,
    change,
    string_agg(name, ',' ORDER BY place) FILTER (change = 'changed') AS changed_columns,
    CASE WHEN change = 'changed' THEN CAST(count(*) FILTER (lost) AS INT) END AS n_lost
FROM compared
WHERE differs OR change <> 'changed'
GROUP BY kaggle_id, change
