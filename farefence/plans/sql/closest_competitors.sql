SELECT route_number, competitor_operator,
       row_number() OVER (
           PARTITION BY route_number ORDER BY listings_faced DESC, pairs DESC, competitor_operator
       )::INT AS competitor_rank,
       listings_faced, pairs, undercut_share, avg_soft_score
FROM (
    SELECT own.route_number, peer.operator_name AS competitor_operator,
           count(DISTINCT own.listing_id) AS listings_faced, count(*) AS pairs,
           avg((peer.price < own.price)::INT) AS undercut_share, avg(soft_score) AS avg_soft_score
    FROM {{peer_pairs}} GROUP BY ALL
)
QUALIFY competitor_rank <= 5
