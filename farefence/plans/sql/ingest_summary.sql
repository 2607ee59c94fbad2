SELECT count(*) AS raw_rows,
       count(*) FILTER (reason = 'bad_doj') AS bad_doj_rows,
       count(*) FILTER (reason = 'missing_price') AS missing_price_rows,
       count(*) FILTER (reason = 'duplicate') AS duplicate_rows,
       count(*) FILTER (reason IS NULL) AS kept_rows,
       count(*) FILTER (reason IS NULL AND operator_name = 'Ownline') AS own_rows,
       count(*) FILTER (reason IS NULL AND operator_name <> 'Ownline') AS competitor_rows,
       count(DISTINCT operator_name) FILTER (reason IS NULL) AS operators,
       count(DISTINCT route_number) FILTER (reason IS NULL) AS routes,
       count(DISTINCT doj) FILTER (reason IS NULL) AS journey_dates,
       count(DISTINCT date_of_extraction) FILTER (reason IS NULL) AS snapshots
FROM {{judged_raw_listings}}
