SELECT record_pos, text FROM ${full_date_forms} WHERE NOT month_day_year AND NOT year_month_day
