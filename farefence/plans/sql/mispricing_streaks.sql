WITH runs AS (
    SELECT *, nth - row_number() OVER (PARTITION BY trip, stage1_flag ORDER BY nth) AS run,
           nth = max(nth) OVER (PARTITION BY trip) AS is_last
    FROM {{observations}} JOIN {{flag_prices}} USING (listing_id)
)
SELECT arg_min(listing_id, nth) AS first_listing_id, stage1_flag,
       min(date_of_extraction) AS first_seen, max(date_of_extraction) AS last_seen,
       count(*) AS streak_length, avg(price_deviation_pct) AS avg_deviation_pct,
       bool_or(is_last) AS still_open
FROM runs WHERE stage1_flag IN ('OVERPRICED', 'UNDERPRICED')
GROUP BY trip, stage1_flag, run HAVING count(*) >= 2
