-- The film records before de-duplication.
SELECT * FROM ${infobox_pages} WHERE has_director AND has_link AND NOT has_episodes
