SELECT listing_id,
       row_number() OVER (
           ORDER BY list_position(
                        ['URGENT', 'HIGH', 'OPPORTUNITY', 'MONITOR', 'REVIEW', 'INVESTIGATE',
                         'INVESTIGATE_EARLY', 'CONSIDER_RAISE', 'OPTIMAL', 'SKIP'], urgency_label),
                    revenue_impact_est DESC, listing_id
       ) AS report_position,
       route_number, doj, day_type, bus_category, departure_time, own_price, peer_median_price,
       peer_q1_price, peer_q3_price, iqr_lower_bound, iqr_upper_bound, price_deviation_abs,
       price_deviation_pct / 100 AS deviation_fraction, stage1_flag, quality_adjustment, final_flag,
       urgency_label, urgency_action, confidence, peer_count, window_used_mins, own_bus_score,
       peer_avg_bus_score, score_diff, occupancy_pct, srp_rank_num, revenue_impact_est
FROM {{score_urgency}}
