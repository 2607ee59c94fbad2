SELECT own.listing_id AS own_listing_id, peer.listing_id AS competitor_listing_id,
       gap AS departure_gap_mins, gap <= 90 AS within_tight_window, own.price AS own_price,
       peer.price AS competitor_price
FROM {{candidate_pairs}} WHERE gap <= 150
