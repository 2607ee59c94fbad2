WITH repriced AS (
    SELECT listing_history.* REPLACE (
        if(discounted_min_price > 0, discounted_min_price, fare_min_price)
            AS weighted_average_price)
    FROM listing_history JOIN {{fare_and_rank_features}} USING (listing_id)
)
SELECT listing_id, own_price AS entry_price, peer_count, window_used_mins, peer_median_price,
       price_deviation_pct, final_flag
FROM (
    WITH listing_history AS (
        SELECT * FROM repriced WHERE operator_name = 'Ownline' OR weighted_average_price IS NOT NULL
    )
    SELECT * FROM {{flagged_listings}}
)
