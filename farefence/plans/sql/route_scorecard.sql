SELECT route_number,
       row_number() OVER (ORDER BY sum(revenue_impact_est) DESC, route_number) AS impact_rank,
       count(*) AS listings, count(*) FILTER (final_flag <> 'NO_DATA') AS judged,
       count(*) FILTER (final_flag = 'OVERPRICED') AS overpriced,
       count(*) FILTER (final_flag = 'OVERPRICED_JUSTIFIED') AS quality_justified,
       count(*) FILTER (final_flag = 'UNDERPRICED') AS underpriced,
       count(*) FILTER (urgency_label = 'URGENT') AS urgent,
       (overpriced + quality_justified + underpriced) / nullif(judged, 0) AS flagged_share,
       median(price_deviation_pct) AS median_deviation_pct, avg(occupancy_pct) AS avg_occupancy,
       sum(revenue_impact_est) AS revenue_impact
FROM {{score_urgency}} GROUP BY route_number
