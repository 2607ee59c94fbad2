-- Every typed row with the reason for dropping it, which is null for a kept row.
SELECT *, CASE WHEN doj IS NULL THEN 'bad_doj'
               WHEN weighted_average_price IS NULL THEN 'missing_price'
               WHEN listing_id <> first_id THEN 'duplicate' END AS reason
FROM (
    SELECT *, min(listing_id) FILTER (weighted_average_price IS NOT NULL) OVER (
        PARTITION BY route_number, doj, date_of_extraction, operator_name, departure_time, bus_type
    ) AS first_id
    FROM {{coerce_listing_types}}
)
