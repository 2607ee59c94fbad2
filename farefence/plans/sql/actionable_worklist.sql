SELECT listing_id, route_number, row_number() OVER route AS route_rank, final_flag, urgency_label,
       urgency_score, revenue_impact_est, sum(revenue_impact_est) OVER route AS running_impact,
       confidence = 'Low' AS needs_verification
FROM {{score_urgency}} WHERE final_flag NOT IN ('OK', 'NO_DATA')
WINDOW route AS (PARTITION BY route_number ORDER BY priority_rank)
