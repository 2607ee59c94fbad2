SELECT listing_id, coalesce(n, 0) AS candidates, coalesce(cheaper, 0) AS cheaper_candidates,
       (cheaper + equal / 2) / n AS price_percentile, nearest.id AS nearest_listing_id,
       nearest.gap AS nearest_gap_mins, nearest.price AS nearest_price
FROM listing_history LEFT JOIN (
    SELECT own.listing_id, count(*) AS n, count(*) FILTER (peer.price < own.price) AS cheaper,
           count(*) FILTER (peer.price = own.price) AS equal,
           min({gap: gap, price: peer.price, id: peer.listing_id}) FILTER (gap IS NOT NULL)
               AS nearest
    FROM {{candidate_pairs}} GROUP BY ALL
) USING (listing_id)
WHERE operator_name = 'Ownline'
