WITH listings AS (
    SELECT * EXCLUDE (seat_prices) REPLACE (true AS is_own) FROM {{featured_listings}}
), candidates AS (
    SELECT {listing_id: a.listing_id} AS own, {price: b.price, bus_score: b.bus_score} AS peer,
           abs(a.departure_mins - b.departure_mins) AS gap
    FROM listings AS a JOIN listings AS b USING (route_number, doj, bus_category)
    WHERE a.date_of_extraction IS NOT DISTINCT FROM b.date_of_extraction
      AND a.operator_name <> b.operator_name
), pairs AS {{peers_among_candidates}}
SELECT operator_name, count(*) AS listings, count(*) FILTER (final_flag = 'NO_DATA') AS no_data,
       count(*) FILTER (final_flag = 'OK') AS in_range,
       count(*) FILTER (final_flag = 'OVERPRICED') AS overpriced,
       count(*) FILTER (final_flag = 'OVERPRICED_JUSTIFIED') AS quality_justified,
       count(*) FILTER (final_flag = 'UNDERPRICED') AS underpriced,
       sum(peer_count)::BIGINT AS peer_pairs,
       round(avg(price_deviation_pct), 9) AS avg_deviation_pct
FROM {{flags_from_pairs}} JOIN listing_history USING (listing_id) GROUP BY operator_name
