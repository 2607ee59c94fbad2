WITH configs AS (SELECT 'defaults' AS config_name),
     scored AS (SELECT *, 'defaults' AS config_name FROM {{score_urgency}})
SELECT * EXCLUDE (config_name) FROM {{summary_per_config}}
