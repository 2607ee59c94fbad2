SELECT listing_id, route_number, bus_category, candidates, within_90, within_150,
       CASE WHEN departure_mins IS NULL THEN 'no_departure_time'
            WHEN candidates = 0 THEN 'no_candidates' WHEN within_150 = 0 THEN 'none_in_window'
            WHEN within_150 < 3 THEN 'still_thin' ELSE 'rescued' END AS outcome
FROM {{candidate_counts}} WHERE is_own AND within_90 < 3
