WITH compared AS (
    SELECT raw.* EXCLUDE (listing_id) REPLACE (
        typed.doj AS doj, typed.date_of_extraction AS date_of_extraction, typed.is_ac AS is_ac,
        typed.is_seater AS is_seater, typed.is_sleeper AS is_sleeper,
        typed.is_seat_layout_available AS is_seat_layout_available,
        typed.is_live_tracking_available AS is_live_tracking_available,
        typed.is_m_ticket_enabled AS is_m_ticket_enabled)
    FROM raw_listings AS raw JOIN {{coerce_listing_types}} AS typed USING (listing_id)
    WHERE typed.doj IS NOT NULL
)
SELECT if(grouping(drop_id) = 1, 'all', 'drop') AS scope, drop_id, column_name,
       count(DISTINCT cell)::INT AS distinct_values, count(*) - count(cell) AS null_rows
FROM (SELECT drop_id, COLUMNS(* EXCLUDE (drop_id))::VARCHAR FROM compared)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (drop_id))))
GROUP BY column_name, ROLLUP (drop_id)
HAVING count(DISTINCT cell) <= 1
