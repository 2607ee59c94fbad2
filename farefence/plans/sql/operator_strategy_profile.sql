WITH levelled AS (
    SELECT *, ln(price / median(price) OVER (PARTITION BY market)) AS level
    FROM {{observations}} WHERE price > 0
), changes AS (
    SELECT operator_name, avg((price_change <> 0)::INT) AS change_share
    FROM {{price_changes}} JOIN listing_history USING (listing_id) GROUP BY operator_name
)
SELECT operator_name, count(*) AS observations, round(avg(level), 9) AS price_level,
       avg((discount_amount > 0)::INT) AS discount_share,
       round(avg(level) FILTER (day_type = 'Weekend') - avg(level) FILTER (day_type = 'Weekday'), 9)
           AS weekend_lift,
       round(avg(level) FILTER (days_to_departure <= 7)
           - avg(level) FILTER (days_to_departure > 7), 9)
           AS late_lift,
       change_share
FROM levelled LEFT JOIN changes USING (operator_name)
GROUP BY operator_name, change_share HAVING count(*) >= 10
