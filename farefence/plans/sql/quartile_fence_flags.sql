SELECT listing_id, lower_bound, upper_bound, flag AS stage1_flag, softened AS final_flag,
       median_fence_flag, softened <> median_fence_flag AS flag_differs
FROM (
    SELECT listing_id, final_flag AS median_fence_flag,
           round(peer_q1_price - 1.5 * iqr, 9) AS lower_bound,
           round(peer_q3_price + 1.5 * iqr, 9) AS upper_bound,
           CASE WHEN peer_count = 0 THEN 'NO_DATA'
                WHEN round(own_price, 9) > upper_bound THEN 'OVERPRICED'
                WHEN round(own_price, 9) < lower_bound THEN 'UNDERPRICED' ELSE 'OK' END AS flag,
           if(flag = 'OVERPRICED' AND score_diff > 0.3, 'OVERPRICED_JUSTIFIED', flag) AS softened
    FROM {{flagged_listings}}
)
