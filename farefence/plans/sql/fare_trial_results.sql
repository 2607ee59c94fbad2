WITH yields AS (
    SELECT listing_id, change_pct, sum(fare * seats_sold) / sum(seats_offered) AS per_seat
    FROM (SELECT DISTINCT ON (lot_id) * FROM fare_trials)
    WHERE fare > 0 AND isfinite(fare) AND seats_offered > 0
      AND seats_sold BETWEEN 0 AND seats_offered
    GROUP BY ALL
)
SELECT urgency_label, changed.change_pct, count(*) AS listings,
       round(avg(control.per_seat), 9) AS control_yield,
       round(avg(changed.per_seat - control.per_seat), 9) AS mean_gain,
       round(stddev_samp(changed.per_seat - control.per_seat) / sqrt(count(*)), 9) AS gain_std_error
FROM yields AS changed JOIN yields AS control USING (listing_id)
JOIN {{score_urgency}} USING (listing_id)
WHERE changed.change_pct <> 0 AND control.change_pct = 0 GROUP BY ALL
