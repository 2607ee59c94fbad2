WITH moments AS (
    SELECT route_number, count(*) AS listings, avg(y) AS mean_y, avg(p) AS mean_p, avg(d) AS mean_d,
           stddev_pop(y) AS sy, stddev_pop(p) AS sp, stddev_pop(d) AS sd, corr(p, d) AS rpd,
           count(DISTINCT y) > 1 AS varies,
           if(varies, corr(y, p), 0) AS ryp, if(varies, corr(y, d), 0) AS ryd,
           listings >= 5 AND count(DISTINCT p) > 1 AND count(DISTINCT d) > 1
               AND rpd * rpd <= 0.9999 AS solvable
    FROM (
        SELECT route_number, occupancy_pct AS y, price_deviation_pct AS p, days_to_departure AS d
        FROM {{flagged_listings}}
        WHERE own_price > 0 AND y IS NOT NULL AND p IS NOT NULL AND dtd_bucket IS NOT NULL
    )
    GROUP BY route_number
), fits AS (
    SELECT *, if(solvable, (ryp - ryd * rpd) / (1 - rpd * rpd), NULL) AS beta_p,
           if(solvable, (ryd - ryp * rpd) / (1 - rpd * rpd), NULL) AS beta_d
    FROM moments
)
SELECT route_number, listings,
       round(mean_y - beta_p * sy / sp * mean_p - beta_d * sy / sd * mean_d, 9) AS base_occupancy,
       round(beta_p * sy / sp, 9) AS deviation_slope, round(beta_d * sy / sd, 9) AS lead_time_slope,
       if(varies, round(beta_p * ryp + beta_d * ryd, 9), NULL) AS r_squared
FROM fits
