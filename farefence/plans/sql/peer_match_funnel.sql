SELECT route_number, count(*) FILTER (is_own) AS own_listings,
       count(*) FILTER (NOT is_own) AS competitor_listings,
       sum(candidates)::BIGINT AS candidate_pairs, sum(within_90)::BIGINT AS pairs_within_90,
       sum(within_150)::BIGINT AS pairs_within_150,
       sum(if(within_90 >= 3, within_90, within_150))::BIGINT AS peer_pairs,
       count(*) FILTER (is_own AND within_90 < 3) AS relaxed_listings,
       count(*) FILTER (is_own AND within_150 = 0) AS unmatched_listings
FROM {{candidate_counts}} GROUP BY route_number
