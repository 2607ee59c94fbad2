-- Each trip's first listing in every dated snapshot, numbered within its trip.
SELECT *, dense_rank() OVER (ORDER BY route_number, doj, operator_name, departure_time, bus_type)
              AS trip,
       row_number() OVER (PARTITION BY route_number, doj, operator_name, departure_time, bus_type
                          ORDER BY date_of_extraction) AS nth,
       dense_rank() OVER (ORDER BY route_number, doj, date_of_extraction, bus_category) AS market
FROM {{featured_listings}}
WHERE listing_id IN (
    SELECT min(listing_id) FROM listing_history WHERE date_of_extraction IS NOT NULL
    GROUP BY route_number, doj, operator_name, departure_time, bus_type, date_of_extraction
)
