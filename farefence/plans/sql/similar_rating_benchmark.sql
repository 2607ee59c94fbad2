SELECT listing_id, own_price, peer_count, coalesce(n, 0) AS similar_peers,
       middle AS similar_median_price,
       CASE WHEN middle > 0 THEN round(100 * (own_price - middle) / middle, 9) END
           AS similar_deviation_pct
FROM {{summarize_peers}} LEFT JOIN (
    SELECT own.listing_id, count(*) AS n, median(peer.price) AS middle
    FROM {{peer_pairs}} WHERE round(abs(own.total_ratings - peer.total_ratings), 9) <= 0.5
    GROUP BY ALL
) USING (listing_id)
