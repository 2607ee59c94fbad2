SELECT listing_id, issue, route_number, operator_name
FROM (
    SELECT listing_id, route_number, operator_name, days_to_departure < 0 AS past_journey,
           price <= 0 AS non_positive_price, total_seats <= 0 AS no_capacity,
           total_seats > 0 AND (available_seats < 0 OR available_seats > total_seats)
               AS seats_out_of_range,
           discount_amount < 0 AS negative_discount,
           fare_list <> '' AND fare_min_price IS NULL AS unreadable_fares,
           departure_mins < 0 OR departure_mins > 1439 AS departure_out_of_range
    FROM {{featured_listings}}
) UNPIVOT (found FOR issue IN (COLUMNS(* EXCLUDE (listing_id, route_number, operator_name))))
WHERE found
