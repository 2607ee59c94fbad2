SELECT listing_id, operator_name = 'Ownline' AS is_own,
       CASE WHEN is_ac AND is_seater AND is_sleeper THEN 'AC_Semi_Sleeper'
            WHEN is_ac AND is_sleeper THEN 'AC_Sleeper' WHEN is_ac AND is_seater THEN 'AC_Seater'
            WHEN is_seater THEN 'Non_AC_Seater' WHEN is_sleeper THEN 'Non_AC_Sleeper'
            ELSE 'AC_Seater' END AS bus_category,
       CASE WHEN total_seats > 0
            THEN least(greatest((total_seats::HUGEINT - available_seats) / total_seats, 0), 1)
       END AS occupancy_pct,
       CASE WHEN total_ratings >= 4.5 THEN 'A' WHEN total_ratings >= 4.0 THEN 'B'
            WHEN total_ratings >= 3.5 THEN 'C' ELSE 'D' END AS rating_band,
       CASE WHEN number_of_reviews >= 500 THEN 'Tier1' WHEN number_of_reviews >= 51 THEN 'Tier2'
            ELSE 'Tier3' END AS review_tier
FROM listing_history
