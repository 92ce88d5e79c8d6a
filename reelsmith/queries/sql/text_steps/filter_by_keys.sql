SELECT record_pos, title FROM ${infobox_pages} WHERE has_director AND has_link AND has_episodes
