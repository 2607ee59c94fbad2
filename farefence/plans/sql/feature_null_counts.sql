-- The profile of the derived columns, without the names of their types.
SELECT column_name, total - filled_rows AS null_rows, filled_rows
FROM (SELECT count(*) AS total, count(COLUMNS(* EXCLUDE (listing_id))) FROM {{derive_features}})
UNPIVOT (filled_rows FOR column_name IN (COLUMNS(* EXCLUDE (total))))
