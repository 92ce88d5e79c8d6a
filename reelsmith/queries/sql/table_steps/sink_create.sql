FROM ${clean_infoboxes}
