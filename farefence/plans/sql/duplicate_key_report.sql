SELECT route_number, doj, operator_name, departure_time, bus_type, date_of_extraction,
       count(*) - 1 AS surplus_rows, count(DISTINCT drop_id) AS drops,
       min(listing_id) AS kept_listing_id,
       arg_min(weighted_average_price, listing_id) AS kept_price,
       min(weighted_average_price) AS min_price, max(weighted_average_price) AS max_price,
       count(DISTINCT weighted_average_price) > 1 AS prices_conflict
FROM {{coerce_listing_types}}
WHERE doj IS NOT NULL AND weighted_average_price IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
