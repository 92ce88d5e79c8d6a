SELECT record_pos, raw_keys, merged_keys FROM ${record_key_lists}
