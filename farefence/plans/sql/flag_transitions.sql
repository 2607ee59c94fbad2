WITH flagged AS {{flag_prices}}
SELECT earlier.final_flag AS from_flag, later.final_flag AS to_flag, count(*) AS transitions,
       count(*) FILTER (price_change < 0) AS price_cuts,
       count(*) FILTER (price_change > 0) AS price_raises,
       count(*) / sum(count(*)) OVER (PARTITION BY from_flag) AS transition_share
FROM {{price_changes}} JOIN flagged AS later USING (listing_id)
JOIN flagged AS earlier ON earlier.listing_id = previous_listing_id
GROUP BY from_flag, to_flag
