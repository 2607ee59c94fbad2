WITH listings AS (SELECT * EXCLUDE (seat_prices) FROM {{featured_listings}}), candidates AS (
    SELECT own, peer, abs(own.departure_mins - peer.departure_mins) AS gap
    FROM listings AS own JOIN listings AS peer
      ON own.route_number = peer.route_number AND own.bus_category = peer.bus_category
     AND own.date_of_extraction IS NOT DISTINCT FROM peer.date_of_extraction
     AND own.day_type = peer.day_type
    WHERE own.is_own AND NOT peer.is_own AND abs(own.doj::DATE - peer.doj::DATE) <= 3
), pairs AS {{peers_among_candidates}}
SELECT listing_id, peer_count,
       (SELECT count(DISTINCT peer.doj::DATE) FROM pairs WHERE own.listing_id = flagged.listing_id)
           AS peer_dates,
       window_used_mins, peer_median_price, confidence, final_flag
FROM {{flags_from_pairs}} AS flagged
