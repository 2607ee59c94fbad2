SELECT date_of_extraction, count(*) FILTER (operator_name = 'Ownline') AS own_rows,
       count(*) FILTER (operator_name <> 'Ownline') AS competitor_rows,
       count(DISTINCT route_number) AS routes, count(DISTINCT doj) AS journey_dates,
       count(DISTINCT operator_name) AS operators,
       count(*) FILTER (doj::DATE < date_of_extraction::DATE) AS past_journey_rows
FROM listing_history GROUP BY date_of_extraction
