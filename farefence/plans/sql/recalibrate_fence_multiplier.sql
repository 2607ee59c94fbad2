WITH benchmarks AS (
    SELECT *, unnest(range(2, 41)) / 4 AS multiplier, 0.3 AS quality FROM {{summarize_peers}}
    WHERE peer_count >= 3 AND date_of_extraction IS NOT NULL
), tried AS (
    SELECT date_trunc('quarter', date_of_extraction)::DATE AS quarter_start, bus_category,
           multiplier,
           count(*) AS n, count(*) FILTER (stage1_flag <> 'OK') AS flagged
    FROM {{flags_from_benchmarks}} GROUP BY ALL
)
SELECT quarter_start, bus_category, n AS listings,
       min(multiplier) FILTER (10 * flagged <= n) AS iqr_multiplier,
       max(flagged) FILTER (multiplier = 1.5) AS flagged_before,
       arg_min(flagged, multiplier) FILTER (10 * flagged <= n) AS flagged_after
FROM tried GROUP BY quarter_start, bus_category, n
