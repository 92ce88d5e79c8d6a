SELECT row_pos, imdb_id, title_wiki, title_kaggle FROM ${join_sources} WHERE (title_wiki = title_kaggle) IS NOT TRUE
