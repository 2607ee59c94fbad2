SELECT total_listings, urgent, monitor, opportunity, investigate, total_revenue_impact,
       avg_price_deviation_pct, coverage.*,
       CASE WHEN avg_price_deviation_pct < 0 THEN 'cheaper'
            WHEN avg_price_deviation_pct > 0 THEN 'dearer'
            WHEN avg_price_deviation_pct = 0 THEN 'level' END AS market_stance
FROM {{executive_summary}} POSITIONAL JOIN (
    SELECT count(DISTINCT route_number) AS routes, count(DISTINCT doj) AS journey_dates,
           count(DISTINCT date_of_extraction) AS snapshots
    FROM listing_history WHERE operator_name = 'Ownline'
) AS coverage
