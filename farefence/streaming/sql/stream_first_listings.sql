SELECT listing_id, drop_id, route_number, doj, operator_name, departure_time, bus_type,
       date_of_extraction, weighted_average_price
FROM {{judged_raw_listings}} WHERE reason IS NULL
