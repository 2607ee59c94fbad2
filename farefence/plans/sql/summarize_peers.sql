WITH listings AS {{featured_listings}}, pairs AS {{peer_pairs}}
SELECT * FROM {{benchmarks_from_pairs}}
