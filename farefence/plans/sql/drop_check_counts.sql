-- The ingestion log per daily file, without its wording and time.
WITH drops AS (
    SELECT drop_id, count(*) AS loaded, count(*) FILTER (doj IS NULL) AS bad_doj,
           count(*) FILTER (reason = 'missing_price') AS missing_price,
           count(DISTINCT first_id) FILTER (sound) AS kept,
           count(DISTINCT first_id) FILTER (sound AND operator_name = 'Ownline') AS own,
           loaded - bad_doj - missing_price - kept AS duplicate
    FROM (SELECT *, coalesce(reason = 'duplicate', true) AS sound FROM {{judged_raw_listings}})
    GROUP BY drop_id
)
SELECT drop_id, check_name, row_count,
       CASE WHEN check_name IN ('bad_doj', 'missing_price', 'duplicate') AND row_count > 0
           THEN 'WARN'
            WHEN check_name = 'own' AND row_count = 0 THEN 'WARN' ELSE 'INFO' END AS level
FROM drops UNPIVOT (row_count FOR check_name IN (COLUMNS(* EXCLUDE (drop_id))))
