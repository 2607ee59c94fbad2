WITH weighted AS (
    SELECT own.listing_id, peer.price, 1 + soft_score AS weight,
           sum(weight) OVER (PARTITION BY own.listing_id ORDER BY peer.price) AS at_or_below,
           sum(weight) OVER (PARTITION BY own.listing_id) AS total
    FROM {{peer_pairs}}
)
SELECT listing_id, coalesce(sum(weight), 0)::BIGINT AS total_weight,
       sum(weight * price) / sum(weight) AS weighted_mean_price,
       min(price) FILTER (at_or_below >= total / 2) AS weighted_median_price,
       count(*) FILTER (weight = 3) AS close_peers,
       median(price) FILTER (weight = 3) AS close_median_price
FROM listing_history LEFT JOIN weighted USING (listing_id)
WHERE operator_name = 'Ownline' GROUP BY listing_id
