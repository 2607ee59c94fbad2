-- The findings of a pricing run, without their wording.
WITH listing_history AS MATERIALIZED {{ingest_listings}},
totals AS (
    FROM (SELECT coalesce(sum(COLUMNS('_(listings|pairs)$')), 0)::BIGINT FROM {{peer_match_funnel}}),
         (SELECT count(*) FILTER (departure_mins IS NULL) AS unreadable_departures,
                 count(*) FILTER (days_to_departure < 0) AS past_journeys
          FROM {{schedule_features}})
), findings AS (
    SELECT check_name, '' AS detail, row_count
    FROM totals UNPIVOT (row_count FOR check_name IN (COLUMNS(*)))
    UNION ALL SELECT 'unreadable_text', departure_time, row_count FROM {{departure_parse_failures}}
    UNION ALL SELECT column_name, column_value, row_count FROM {{value_distributions}}
)
SELECT *, CASE WHEN check_name IN ('unreadable_departures', 'past_journeys') AND row_count > 0
                 OR check_name IN ('own_listings', 'candidate_pairs') AND row_count = 0
               THEN 'WARN' ELSE 'INFO' END AS level
FROM findings
