SELECT listing_id, doj, date_of_extraction FROM {{coerce_listing_types}}
