SELECT route_number, is_own, day_type, dtd_bucket, count(*) AS listings,
       avg(occupancy_pct) AS avg_occupancy, avg((occupancy_pct < 0.5)::INT) AS low_occupancy_share,
       avg((occupancy_pct > 0.75)::INT) AS high_occupancy_share, median(price) AS median_price,
       avg((discount_amount > 0)::INT) AS discount_share
FROM {{featured_listings}} WHERE dtd_bucket IS NOT NULL GROUP BY ALL
