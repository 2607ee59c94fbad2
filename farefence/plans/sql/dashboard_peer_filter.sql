SELECT listing_id, level::INT AS soft_score, count(*) FILTER (pairs.soft_score = level) AS peers,
       count(competitor_price) AS kept_peers, median(competitor_price) AS kept_median_price
FROM (SELECT listing_id, unnest([0, 1, 2]) AS level FROM listing_history
      WHERE operator_name = 'Ownline')
LEFT JOIN {{build_peer_groups}} AS pairs
    ON own_listing_id = listing_id AND pairs.soft_score >= level
GROUP BY listing_id, level
