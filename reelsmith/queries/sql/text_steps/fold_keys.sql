SELECT record_pos, folded_keys, other_keys FROM ${record_key_lists}
