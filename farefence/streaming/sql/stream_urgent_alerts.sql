-- Putting the load in front of the route keeps peers within their own load.
WITH per_load AS (
    SELECT * REPLACE (loaded_at || '/' || route_number AS route_number) FROM listing_history
), scored AS (
    WITH listing_history AS (SELECT * FROM per_load)
    SELECT listing_id, urgency_label, revenue_impact_est FROM {{score_urgency}}
), latest AS (
    SELECT *, (route_number, doj, departure_time, bus_type) AS trip
    FROM scored JOIN listing_history USING (listing_id) WHERE date_of_extraction IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trip, loaded_at ORDER BY date_of_extraction DESC, listing_id) = 1
)
SELECT listing_id, loaded_at, route_number, doj, urgency_label,
       lag(urgency_label) OVER (PARTITION BY trip ORDER BY loaded_at) AS previous_label,
       revenue_impact_est
FROM latest
WHERE NOT EXISTS (
    SELECT 1 FROM latest AS earlier
    WHERE earlier.trip = latest.trip AND earlier.loaded_at < latest.loaded_at
      AND earlier.date_of_extraction >= latest.date_of_extraction
)
QUALIFY urgency_label IN ('URGENT', 'OPPORTUNITY') AND urgency_label IS DISTINCT FROM previous_label
