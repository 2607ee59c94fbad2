WITH featured AS {{featured_listings}}
SELECT *, CASE WHEN midweek_median > 0 THEN median_price / midweek_median END AS price_ratio
FROM (
    SELECT route_number, bus_category, (isodow(doj) - 1)::INT AS weekday_number,
           count(*) AS listings, median(price) AS median_price, avg(occupancy_pct) AS avg_occupancy
    FROM featured GROUP BY ALL
) LEFT JOIN (
    SELECT route_number, bus_category, median(price) AS midweek_median
    FROM featured WHERE isodow(doj) <= 4 GROUP BY ALL
) USING (route_number, bus_category)
