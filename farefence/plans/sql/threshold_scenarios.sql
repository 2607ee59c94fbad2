WITH configs AS (
    SELECT config_name, coalesce(our_operator, 'Ownline') AS us,
           coalesce(departure_window_mins, 90) AS tight,
           coalesce(departure_window_relaxed_mins, 150) AS wide,
           coalesce(min_peer_group, 3) AS enough,
           coalesce(weekend_days, [4, 5, 6]) AS weekend,
           coalesce(iqr_multiplier, 1.5) AS multiplier,
           coalesce(quality_score_threshold, 0.3) AS quality, coalesce(occupancy_low, 0.5) AS low,
           coalesce(occupancy_high, 0.75) AS high,
           coalesce(occupancy_consider_raise, 0.85) AS nearly_full
    FROM pricing_configs
), listings AS {{featured_listings}},
own AS (SELECT * FROM configs JOIN listings ON operator_name = us),
pairs AS (
    SELECT config_name, own.listing_id, peer.price, peer.bus_score,
           abs(own.departure_mins - peer.departure_mins) AS gap
    FROM own JOIN listings AS peer USING (route_number, doj, bus_category)
    WHERE own.date_of_extraction IS NOT DISTINCT FROM peer.date_of_extraction
      AND peer.operator_name <> us
    QUALIFY gap <= if(
        count(*) FILTER (gap <= tight) OVER (PARTITION BY config_name, own.listing_id) >= enough,
        tight, wide)
), benchmarks AS (
    SELECT *, price AS own_price, bus_score AS own_bus_score, coalesce(n, 0) AS peer_count,
           CASE WHEN peer_count >= 5 THEN 'High' WHEN peer_count >= enough THEN 'Medium'
                ELSE 'Low' END AS confidence
    FROM own LEFT JOIN (
        SELECT config_name, listing_id, count(*) AS n, median(price) AS peer_median_price,
               quantile_cont(price, 0.25) AS peer_q1_price,
               quantile_cont(price, 0.75) AS peer_q3_price, avg(bus_score) AS peer_avg_bus_score
        FROM pairs GROUP BY ALL
    ) USING (config_name, listing_id)
), flags AS MATERIALIZED {{flags_from_benchmarks}}, scored AS {{urgency_from_flags}}
SELECT *, (SELECT count(*) FROM own
           WHERE own.config_name = summary.config_name AND list_contains(weekend, isodow(doj) - 1))
              AS weekend_listings
FROM {{summary_per_config}} AS summary
