SELECT own_listing_id, competitor_listing_id,
       row_number() OVER (ORDER BY own_listing_id, departure_gap_mins, competitor_listing_id)::INT
           AS sample_position,
       route_number, doj, bus_category, own_departure, competitor_departure, departure_gap_mins,
       competitor_price, competitor_bus_score, competitor_operator, operator_size, same_rating_band,
       same_review_tier, soft_score, peer_group_size, confidence, window_used_mins
FROM {{build_peer_groups}} QUALIFY sample_position <= 5000
