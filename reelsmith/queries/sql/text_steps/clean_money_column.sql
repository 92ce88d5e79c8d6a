SELECT record_pos, budget FROM ${parse_money_fields}
