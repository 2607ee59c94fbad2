WITH parsed AS (SELECT * FROM {{featured_listings}})
SELECT departure_time,
       row_number() OVER (ORDER BY count(*) DESC, departure_time)::INT AS failure_rank,
       count(*) AS row_count, (SELECT count(departure_mins) FROM parsed) AS parsed_rows,
       (SELECT count(*) - count(departure_mins) FROM parsed) AS failed_rows
FROM parsed WHERE departure_mins IS NULL
GROUP BY departure_time QUALIFY failure_rank <= 5
