SELECT row_pos, video AS text, coalesce(video = 'True', false) AS result FROM metadata_updates
