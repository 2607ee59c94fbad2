WITH seen AS {{observations}}
SELECT later.listing_id, earlier.listing_id AS previous_listing_id,
       (later.date_of_extraction::DATE - earlier.date_of_extraction::DATE)::INT AS days_between,
       later.price - earlier.price AS price_change,
       CASE WHEN earlier.price > 0 THEN 100 * price_change / earlier.price END AS price_change_pct,
       earlier.available_seats - later.available_seats AS seats_sold
FROM seen AS later JOIN seen AS earlier ON later.trip = earlier.trip AND later.nth = earlier.nth + 1
