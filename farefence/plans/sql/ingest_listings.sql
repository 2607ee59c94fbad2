SELECT * EXCLUDE (drop_id, first_id, reason) FROM {{judged_raw_listings}} WHERE reason IS NULL
