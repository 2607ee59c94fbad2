SELECT listing_id, if(isodow(doj) >= 5, 'Weekend', 'Weekday') AS day_type,
       clock[1] * 60 + clock[2] AS departure_mins, days AS days_to_departure,
       CASE WHEN days < -998 THEN NULL WHEN days <= 0 THEN 'Past' WHEN days <= 7 THEN '0-7 days'
            WHEN days <= 14 THEN '8-14 days' WHEN days <= 30 THEN '15-30 days'
            WHEN days <= 60 THEN '31-60 days' WHEN days <= 999 THEN '60+ days' END AS dtd_bucket
FROM (
    SELECT *, (doj::DATE - date_of_extraction::DATE)::INT AS days,
           [try_cast(regexp_extract(
               piece, '^[\pZ\t-\r\x{85}]*([+-]?\d{1,6})[\pZ\t-\r\x{85}]*$', 1) AS INT)
            FOR piece IN string_split(departure_time, ':')] AS clock
    FROM listing_history
)
