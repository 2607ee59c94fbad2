WITH months AS (
    SELECT route_number, bus_category, date_trunc('month', date_of_extraction)::DATE AS month_start,
           count(*) FILTER (is_own) AS own_rows, count(*) FILTER (NOT is_own) AS competitor_rows,
           median(price) FILTER (is_own) AS own_median,
           median(price) FILTER (NOT is_own) AS competitor_median
    FROM {{featured_listings}} WHERE date_of_extraction IS NOT NULL GROUP BY ALL
)
SELECT this.*,
       CASE WHEN this.competitor_median > 0 THEN this.own_median / this.competitor_median END
           AS price_index,
       CASE WHEN prior.competitor_median > 0
           THEN this.competitor_median / prior.competitor_median END
           AS market_month_ratio
FROM months AS this LEFT JOIN months AS prior
  ON prior.route_number = this.route_number AND prior.bus_category = this.bus_category
 AND prior.month_start = this.month_start - INTERVAL 1 MONTH
