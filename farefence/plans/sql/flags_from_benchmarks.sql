-- The rows of `benchmarks` with their flags, under each row's multiplier and quality threshold.
SELECT *, round(peer_q3_price - peer_q1_price, 9) AS iqr,
       round(peer_median_price - multiplier * iqr, 9) AS iqr_lower_bound,
       round(peer_median_price + multiplier * iqr, 9) AS iqr_upper_bound,
       CASE WHEN peer_count = 0 OR own_price IS NULL THEN 'NO_DATA'
            WHEN round(own_price, 9) > iqr_upper_bound THEN 'OVERPRICED'
            WHEN round(own_price, 9) < iqr_lower_bound THEN 'UNDERPRICED'
            ELSE 'OK' END AS stage1_flag,
       round(own_price - peer_median_price, 9) AS price_deviation_abs,
       CASE WHEN peer_median_price > 0 THEN 100 * price_deviation_abs / peer_median_price END
           AS price_deviation_pct,
       round(own_bus_score - peer_avg_bus_score, 9) AS score_diff,
       CASE WHEN stage1_flag IN ('NO_DATA', 'OK') THEN 'N/A'
            WHEN score_diff IS NULL THEN 'Score_Unavailable'
            WHEN stage1_flag = 'OVERPRICED' AND score_diff > quality THEN 'Quality_Justified'
            WHEN stage1_flag = 'UNDERPRICED' AND score_diff < -quality THEN 'Quality_Consistent'
            ELSE 'Not_Justified' END AS quality_adjustment,
       if(quality_adjustment = 'Quality_Justified', 'OVERPRICED_JUSTIFIED', stage1_flag)
           AS final_flag
FROM benchmarks
