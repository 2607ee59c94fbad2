WITH flags AS MATERIALIZED (
    SELECT *, 0.5 AS low, 0.75 AS high, 0.85 AS nearly_full FROM {{flagged_listings}}
)
SELECT listing_id,
       row_number() OVER (ORDER BY urgency_score DESC, revenue_impact_est DESC, listing_id)
           AS priority_rank,
       route_number, doj, date_of_extraction, day_type, bus_category, departure_time, own_price,
       own_bus_score, own_rating, occupancy_pct, srp_rank_num, peer_count, peer_median_price,
       peer_q1_price, peer_q3_price, peer_min_price, peer_max_price, peer_avg_bus_score,
       window_used_mins, confidence, iqr_lower_bound, iqr_upper_bound, price_deviation_abs,
       price_deviation_pct, stage1_flag, quality_adjustment, score_diff, final_flag, urgency_label,
       urgency_score,
       CASE urgency_label
           WHEN 'URGENT' THEN 'Cut the fare now: it is above the market and seats are not selling'
           WHEN 'HIGH' THEN 'Move the fare toward the market before sales stall'
           WHEN 'OPPORTUNITY' THEN 'Raise the fare: it is below the market and the bus is filling'
           WHEN 'MONITOR' THEN 'Keep the premium for as long as sales or quality support it'
           WHEN 'REVIEW' THEN 'Check whether the fare needs to be this far below the market'
           WHEN 'INVESTIGATE' THEN 'Look past the fare: the bus is cheap and still not selling'
           WHEN 'INVESTIGATE_EARLY' THEN 'Look again nearer departure: booking has barely begun'
           WHEN 'CONSIDER_RAISE' THEN 'Try a higher fare on the last seats'
           WHEN 'OPTIMAL' THEN 'Leave the fare as it is'
           WHEN 'SKIP' THEN 'Set the fare by hand: there is nothing to compare it with'
       END AS urgency_action,
       revenue_impact_est, days_to_departure, dtd_bucket
FROM {{urgency_from_flags}}
