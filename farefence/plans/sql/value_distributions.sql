WITH buckets AS (
    SELECT ['Past', '0-7 days', '8-14 days', '15-30 days', '31-60 days', '60+ days'] AS names
), cells AS (
    SELECT column_name, column_value, 1 AS n FROM {{featured_listings}}
    UNPIVOT (column_value FOR column_name IN (day_type, bus_category, dtd_bucket))
    UNION ALL
    SELECT column_name, column_value, 1
    FROM (SELECT * REPLACE (nullif(quality_adjustment, 'N/A') AS quality_adjustment)
          FROM {{score_urgency}})
    UNPIVOT (column_value FOR column_name
             IN (confidence, stage1_flag, final_flag, urgency_label, quality_adjustment))
    UNION ALL
    SELECT 'dtd_bucket', unnest(names), 0 FROM buckets
)
SELECT column_name, column_value, sum(n)::BIGINT AS row_count,
       row_number() OVER (
           PARTITION BY column_name
           ORDER BY list_position((SELECT names FROM buckets), column_value), sum(n) DESC,
                    column_value
       )::INT AS value_rank
FROM cells GROUP BY column_name, column_value
