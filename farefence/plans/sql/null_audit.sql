WITH audited AS (SELECT * FROM {{coerce_listing_types}} WHERE doj IS NOT NULL)
SELECT * FROM {{nulls_of_audited}}
