SELECT listing_id, drop_id, file_name, deliveries, route_number, doj, operator_name, departure_time,
       bus_type, date_of_extraction, weighted_average_price, available_seats
FROM {{coerce_listing_types}} JOIN (
    SELECT file_name, last(drop_id ORDER BY arrived_at, drop_id) AS drop_id,
           count(DISTINCT drop_id) AS deliveries
    FROM drop_notices GROUP BY file_name
) USING (drop_id)
WHERE doj IS NOT NULL AND weighted_average_price IS NOT NULL
QUALIFY listing_id = min(listing_id) OVER (
    PARTITION BY drop_id, route_number, doj, operator_name, departure_time, bus_type,
                 date_of_extraction)
