SELECT operator_name,
       row_number() OVER (ORDER BY count(*) DESC, operator_name)::INT AS operator_rank,
       count(*) AS listing_count, operator_name = 'Ownline' AS is_own
FROM {{ingest_listings}} GROUP BY operator_name QUALIFY operator_rank <= 5
