SELECT listing_id, row_number() OVER (ORDER BY listing_id) - 1 AS row_id, is_own, day_type,
       departure_mins, bus_category, occupancy_pct, srp_rank_num, srp_total_listings,
       fare_min_price, discounted_min_price, discount_amount, rating_band, review_tier,
       op_listing_count, operator_size, days_to_departure, dtd_bucket
FROM {{featured_listings}} JOIN {{operator_sizes}} USING (operator_name)
