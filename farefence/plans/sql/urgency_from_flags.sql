-- The rows of `flags` with their urgency, under each row's occupancy thresholds.
SELECT *,
       CASE WHEN final_flag = 'NO_DATA' THEN 'SKIP'
            WHEN final_flag = 'OVERPRICED' AND occupancy_pct < low THEN 'URGENT'
            WHEN final_flag = 'OVERPRICED' AND occupancy_pct > high THEN 'MONITOR'
            WHEN final_flag = 'OVERPRICED' THEN 'HIGH'
            WHEN final_flag = 'OVERPRICED_JUSTIFIED' THEN 'MONITOR'
            WHEN final_flag = 'UNDERPRICED' AND occupancy_pct > high THEN 'OPPORTUNITY'
            WHEN final_flag = 'UNDERPRICED' AND occupancy_pct < low
                THEN if(days_to_departure > 30, 'INVESTIGATE_EARLY', 'INVESTIGATE')
            WHEN final_flag = 'UNDERPRICED' THEN 'REVIEW'
            WHEN occupancy_pct > nearly_full THEN 'CONSIDER_RAISE'
            ELSE 'OPTIMAL' END AS urgency_label,
       CASE WHEN urgency_label IN ('URGENT', 'OPPORTUNITY') THEN 4
            WHEN urgency_label = 'HIGH' THEN 3
            WHEN urgency_label IN ('MONITOR', 'REVIEW') THEN 2
            WHEN urgency_label IN ('OPTIMAL', 'SKIP') THEN 0 ELSE 1 END AS urgency_score,
       if(final_flag IN ('OK', 'NO_DATA'), 0,
          round_even(round(abs(price_deviation_abs) * available_seats, 6), 0)) AS revenue_impact_est
FROM flags
