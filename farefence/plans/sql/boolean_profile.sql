SELECT column_name, true_rows, total - true_rows AS false_rows
FROM (
    SELECT count(*) AS total, count(nullif(COLUMNS('^is_'), false))
    FROM {{coerce_listing_types}} WHERE doj IS NOT NULL
) UNPIVOT (true_rows FOR column_name IN (COLUMNS('^is_')))
