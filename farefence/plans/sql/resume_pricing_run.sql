WITH listing_history AS MATERIALIZED {{ingest_listings}}, sizes AS (
    SELECT count(*) AS validated, count(*) AS featured,
           (SELECT count(*) FROM {{peer_pairs}}) AS peer_groups,
           count(*) FILTER (operator_name = 'Ownline') AS peer_summary, peer_summary AS flags,
           peer_summary AS final_output, 1::BIGINT AS executive_summary
    FROM listing_history
)
SELECT table_name, row_count,
       if(table_name IN ('flags', 'final_output', 'executive_summary'), 2, 1) AS written_in_attempt
FROM sizes UNPIVOT (row_count FOR table_name IN (COLUMNS(*)))
