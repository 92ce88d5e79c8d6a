SELECT
    source_key,
    coalesce(old.n, 0) AS n_old,
    coalesce(new.n, 0) AS n_new,
    coalesce(old.share, (SELECT any_value(0.0) FROM ${infobox_objects})) AS share_old,
    coalesce(new.share, (SELECT any_value(0.0) FROM ${delivered_infoboxes})) AS share_new,
    CASE WHEN old.n IS NULL THEN 'new' WHEN new.n IS NULL THEN 'gone' ELSE 'both' END AS status
FROM ${key_shares} AS old
FULL JOIN (WITH infoboxes AS ${delivered_infoboxes} FROM ${key_shares}) AS new USING (source_key)
