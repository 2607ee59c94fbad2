SELECT own.listing_id AS own_listing_id, peer.listing_id AS competitor_listing_id, own.route_number,
       own.doj, own.date_of_extraction, own.day_type, own.bus_category,
       own.departure_time AS own_departure, peer.departure_time AS competitor_departure,
       gap AS departure_gap_mins, window_used_mins, peer.price AS competitor_price,
       peer.bus_score AS competitor_bus_score, peer.total_ratings AS competitor_rating,
       peer.operator_name AS competitor_operator, operator_size,
       own.rating_band = peer.rating_band AS same_rating_band,
       own.review_tier = peer.review_tier AS same_review_tier, soft_score,
       count(*) OVER (PARTITION BY own.listing_id) AS peer_group_size,
       CASE WHEN peer_group_size >= 5 THEN 'High' WHEN peer_group_size >= 3 THEN 'Medium'
            ELSE 'Low' END AS confidence
FROM {{peer_pairs}} JOIN {{operator_sizes}} AS sizes ON sizes.operator_name = peer.operator_name
