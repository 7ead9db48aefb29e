SELECT * EXCLUDE (is_new) FROM days WHERE NOT is_new
