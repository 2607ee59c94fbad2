-- The own listings with all benchmark and flag columns.
WITH listings AS {{featured_listings}}, pairs AS {{peer_pairs}}
SELECT * FROM {{flags_from_pairs}}
