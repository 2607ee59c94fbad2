WITH runs AS (
    SELECT *, nth - row_number() OVER (PARTITION BY trip, price ORDER BY nth) AS run
    FROM {{observations}}
)
SELECT arg_min(listing_id, nth) AS listing_id, route_number, doj, operator_name, departure_time,
       bus_type, price AS weighted_average_price, min(date_of_extraction) AS valid_from,
       lead(valid_from) OVER (PARTITION BY trip ORDER BY valid_from) AS valid_to,
       max(date_of_extraction) AS last_seen, count(*) AS observations,
       valid_to IS NULL AS is_current
FROM runs GROUP BY trip, run, price, route_number, doj, operator_name, departure_time, bus_type
