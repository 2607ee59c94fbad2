-- The executive summary of `scored` for each row of `configs`.
SELECT config_name, count(listing_id) AS total_listings,
       count(*) FILTER (urgency_label = 'URGENT') AS urgent,
       count(*) FILTER (urgency_label = 'HIGH') AS high_priority,
       count(*) FILTER (urgency_label = 'OPPORTUNITY') AS opportunity,
       count(*) FILTER (urgency_label = 'MONITOR') AS monitor,
       count(*) FILTER (urgency_label = 'INVESTIGATE') AS investigate,
       count(*) FILTER (urgency_label = 'INVESTIGATE_EARLY') AS investigate_early,
       count(*) FILTER (urgency_label = 'OPTIMAL') AS optimal,
       count(*) FILTER (final_flag = 'OVERPRICED') AS overpriced,
       count(*) FILTER (final_flag = 'UNDERPRICED') AS underpriced,
       count(*) FILTER (final_flag = 'OVERPRICED_JUSTIFIED') AS quality_justified,
       round_even(avg(price_deviation_pct), 2) AS avg_price_deviation_pct,
       coalesce(sum(revenue_impact_est), 0) AS total_revenue_impact,
       count(*) FILTER (confidence = 'High') AS high_confidence,
       count(*) FILTER (confidence = 'Low') AS low_confidence
FROM configs LEFT JOIN scored USING (config_name) GROUP BY config_name
