-- Holds while the standard threshold set equals the defaults.
WITH listing_history AS MATERIALIZED {{ingest_listings}}
SELECT * FROM {{score_urgency}}
