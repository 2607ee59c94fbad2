-- The columns of `audited` that hold nulls.
SELECT column_name, null_rows, 100 * null_rows / total AS null_pct,
       if(10 * null_rows > total, 'WARN', 'INFO') AS level,
       row_number() OVER (ORDER BY null_rows DESC, column_name)::INT AS audit_rank
FROM (SELECT count(*) AS total, count(*) - count(COLUMNS(*)) FROM audited)
UNPIVOT (null_rows FOR column_name IN (COLUMNS(* EXCLUDE (total))))
WHERE null_rows > 0
