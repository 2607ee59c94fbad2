-- The listings with the features that matching needs.
SELECT *, weighted_average_price AS price
FROM listing_history
JOIN {{schedule_features}} USING (listing_id)
JOIN {{bus_quality_features}} USING (listing_id)
JOIN {{fare_and_rank_features}} USING (listing_id)
