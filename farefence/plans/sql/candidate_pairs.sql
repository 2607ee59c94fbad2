-- Every own listing with every competitor of its market.
WITH listings AS (SELECT * EXCLUDE (seat_prices) FROM {{featured_listings}})
SELECT own, peer, abs(own.departure_mins - peer.departure_mins) AS gap
FROM listings AS own JOIN listings AS peer
  ON own.route_number = peer.route_number AND own.doj = peer.doj
 AND own.bus_category = peer.bus_category
 AND own.date_of_extraction IS NOT DISTINCT FROM peer.date_of_extraction
WHERE own.is_own AND NOT peer.is_own
