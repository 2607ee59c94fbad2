WITH pages AS (
    SELECT route_number, doj, date_of_extraction, list(trip) AS trips, list((trip, price)) AS offers
    FROM {{observations}} GROUP BY ALL
), compared AS (
    SELECT *, lag(date_of_extraction) OVER search AS previous_extraction,
           len(lag(trips) OVER search) AS size_before,
           len(list_intersect(trips, lag(trips) OVER search)) AS stayed,
           len(list_intersect(offers, lag(offers) OVER search)) AS unchanged
    FROM pages WINDOW search AS (PARTITION BY route_number, doj ORDER BY date_of_extraction)
)
SELECT route_number, doj, date_of_extraction, previous_extraction, len(trips) - stayed AS added,
       size_before - stayed AS removed, stayed, stayed - unchanged AS repriced
FROM compared WHERE previous_extraction IS NOT NULL
