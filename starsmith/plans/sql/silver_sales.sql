SELECT * EXCLUDE (is_late) FROM cleansed_deliveries WHERE NOT is_late
