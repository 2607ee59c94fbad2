SELECT listing_id, own_price, peer_count, peer_median_price, confidence, iqr, iqr_lower_bound,
       iqr_upper_bound, stage1_flag, price_deviation_abs, price_deviation_pct, score_diff,
       quality_adjustment, final_flag
FROM {{flagged_listings}}
