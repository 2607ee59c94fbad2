WITH flags AS MATERIALIZED (
    SELECT * REPLACE (1 AS available_seats, 0 AS days_to_departure),
           0.5 AS low, 0.75 AS high, 0.85 AS nearly_full
    FROM {{flagged_listings}}
)
SELECT listing_id,
       row_number() OVER (ORDER BY urgency_score DESC, revenue_impact_est DESC, listing_id)
           AS priority_rank,
       occupancy_pct, price_deviation_abs, final_flag, urgency_label, urgency_score,
       revenue_impact_est
FROM {{urgency_from_flags}}
