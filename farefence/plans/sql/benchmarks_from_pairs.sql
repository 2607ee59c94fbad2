-- The own rows of `listings`, benchmarked against their rows in `pairs`.
SELECT listing_id, route_number, doj, date_of_extraction, day_type, bus_category, departure_time,
       price AS own_price, bus_score AS own_bus_score, total_ratings AS own_rating, occupancy_pct,
       srp_rank_num, available_seats, days_to_departure, dtd_bucket, coalesce(n, 0) AS peer_count,
       peers.* EXCLUDE (listing_id, n),
       CASE WHEN n >= 5 THEN 'High' WHEN n >= 3 THEN 'Medium' ELSE 'Low' END AS confidence
FROM listings LEFT JOIN (
    SELECT own.listing_id, count(*) AS n, median(peer.price) AS peer_median_price,
           quantile_cont(peer.price, 0.25) AS peer_q1_price,
           quantile_cont(peer.price, 0.75) AS peer_q3_price, min(peer.price) AS peer_min_price,
           max(peer.price) AS peer_max_price, avg(peer.bus_score) AS peer_avg_bus_score,
           max(window_used_mins) AS window_used_mins
    FROM pairs GROUP BY own.listing_id
) AS peers USING (listing_id)
WHERE is_own
