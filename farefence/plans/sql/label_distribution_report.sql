WITH scored AS (SELECT final_flag AS flag, urgency_label AS urgency FROM {{score_urgency}})
SELECT label_kind, label_name, meaning, coalesce(n, 0) AS listings,
       listings / (SELECT nullif(count(*), 0) FROM scored) AS listing_share
FROM report_labels FULL JOIN (
    SELECT label_kind, label_name, count(*) AS n
    FROM scored UNPIVOT (label_name FOR label_kind IN (flag, urgency)) GROUP BY ALL
) USING (label_kind, label_name)
