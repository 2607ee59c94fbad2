SELECT measure_name, count(v) AS value_count, round_even(avg(v), 1) AS mean_value,
       round_even(stddev_samp(v), 1) AS std_value, min(v)::DOUBLE AS min_value,
       round_even(quantile_cont(v, 0.25), 1) AS q1_value, round_even(median(v), 1) AS median_value,
       round_even(quantile_cont(v, 0.75), 1) AS q3_value, max(v)::DOUBLE AS max_value
FROM (
    SELECT 'days_to_departure' AS measure_name, days_to_departure AS v FROM {{schedule_features}}
    UNION ALL SELECT 'peer_count', peer_count FROM {{summarize_peers}}
    UNION ALL VALUES ('days_to_departure', NULL), ('peer_count', NULL)
)
GROUP BY measure_name
