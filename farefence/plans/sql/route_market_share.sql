WITH latest AS (
    SELECT * FROM {{observations}} QUALIFY nth = max(nth) OVER (PARTITION BY trip)
), shares AS (
    SELECT route_number, date_trunc('month', doj)::DATE AS month_start, operator_name,
           sum(total_seats) AS seats,
           seats / sum(seats) OVER (PARTITION BY route_number, month_start) AS part
    FROM latest WHERE total_seats > 0 GROUP BY route_number, month_start, operator_name
)
SELECT route_number, month_start, sum(seats)::BIGINT AS offered_seats, count(*) AS operators,
       coalesce(sum(part) FILTER (operator_name = 'Ownline'), 0) AS own_share,
       first(operator_name ORDER BY seats DESC, operator_name) AS leader_name,
       max(part) AS leader_share, sum(part * part) AS concentration
FROM shares GROUP BY ALL
