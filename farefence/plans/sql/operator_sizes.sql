SELECT operator_name, n AS op_listing_count,
       CASE WHEN n >= large_threshold THEN 'Large' WHEN n <= small_threshold THEN 'Small'
            ELSE 'Medium' END AS operator_size,
       large_threshold, small_threshold
FROM (
    SELECT operator_name, count(*) AS n,
           round(quantile_cont(count(*), 0.8) OVER (), 6) AS large_threshold,
           round(quantile_cont(count(*), 0.2) OVER (), 6) AS small_threshold
    FROM listing_history GROUP BY operator_name
)
