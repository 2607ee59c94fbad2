SELECT listing_id, extraction_day, last_drop_id, window_used_mins, peer_count, peer_median_price,
       final_flag, urgency_label, revenue_impact_est
FROM {{full_pricing_run}} JOIN (
    SELECT date_of_extraction::DATE AS extraction_day, max(drop_id) AS last_drop_id
    FROM {{coerce_listing_types}} WHERE doj IS NOT NULL AND weighted_average_price IS NOT NULL
    GROUP BY ALL
) ON extraction_day IS NOT DISTINCT FROM date_of_extraction::DATE
