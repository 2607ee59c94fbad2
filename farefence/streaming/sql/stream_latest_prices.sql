SELECT route_number, doj, operator_name, departure_time, bus_type, listing_id, date_of_extraction,
       weighted_average_price, available_seats, count(*) OVER trip AS sightings
FROM listing_history WHERE date_of_extraction IS NOT NULL
WINDOW trip AS (PARTITION BY route_number, doj, operator_name, departure_time, bus_type)
QUALIFY row_number() OVER (trip ORDER BY date_of_extraction DESC, listing_id) = 1
