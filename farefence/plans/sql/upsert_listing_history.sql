WITH target AS (
    SELECT * EXCLUDE (listing_id, loaded_at) FROM listing_history
    QUALIFY listing_id = min(listing_id) OVER (
        PARTITION BY route_number, doj, operator_name, departure_time, bus_type, date_of_extraction)
), versions AS (
    SELECT * EXCLUDE (is_new), bool_or(is_new) AS in_source, bool_or(NOT is_new) AS in_target
    FROM (SELECT *, false AS is_new FROM target
          UNION ALL SELECT * EXCLUDE (listing_id), true FROM {{ingest_listings}})
    GROUP BY ALL
)
SELECT * EXCLUDE (in_source, in_target),
       CASE WHEN count(*) OVER listing = 2 THEN 'updated' WHEN NOT in_source THEN 'retained'
            WHEN in_target THEN 'unchanged' ELSE 'inserted' END AS merge_action
FROM versions
WINDOW listing AS (
    PARTITION BY route_number, doj, operator_name, departure_time, bus_type, date_of_extraction)
QUALIFY in_source OR merge_action = 'retained'
