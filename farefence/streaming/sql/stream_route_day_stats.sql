SELECT route_number, date_of_extraction::DATE AS extraction_day,
       count(*) FILTER (is_own) AS own_rows, count(*) FILTER (NOT is_own) AS competitor_rows,
       avg(price) FILTER (is_own) AS own_avg_price,
       avg(price) FILTER (NOT is_own) AS competitor_avg_price,
       min(price) FILTER (NOT is_own) AS competitor_min_price,
       max(price) FILTER (NOT is_own) AS competitor_max_price,
       count(*) FILTER (loaded_at - date_of_extraction > INTERVAL 48 HOUR) AS late_rows
FROM {{featured_listings}} WHERE date_of_extraction IS NOT NULL GROUP BY ALL
