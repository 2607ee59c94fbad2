SELECT listing_id, raw.drop_id, reason, if(reason = 'duplicate', first_id, NULL) AS kept_listing_id,
       raw.doj AS raw_doj, raw.weighted_average_price AS raw_price
FROM {{judged_raw_listings}} JOIN raw_listings AS raw USING (listing_id)
WHERE reason IS NOT NULL
