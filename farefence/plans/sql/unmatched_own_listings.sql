SELECT listing_id, route_number, doj, date_of_extraction, bus_category, departure_time,
       price AS own_price
FROM {{featured_listings}}
WHERE is_own AND listing_id NOT IN (SELECT own.listing_id FROM {{peer_pairs}})
