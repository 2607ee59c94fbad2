-- Every listing with the number of its candidates, which is 0 for a competitor.
SELECT listings.*, coalesce(COLUMNS(counts.* EXCLUDE (listing_id)), 0)
FROM {{featured_listings}} AS listings LEFT JOIN (
    SELECT own.listing_id, count(*) AS candidates, count(*) FILTER (gap <= 90) AS within_90,
           count(*) FILTER (gap <= 150) AS within_150
    FROM {{candidate_pairs}} GROUP BY ALL
) AS counts USING (listing_id)
