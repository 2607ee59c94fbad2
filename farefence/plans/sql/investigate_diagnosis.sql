SELECT listing_id, srp_rank_num, peer_median_rank, score_diff, occupancy_pct, peer_avg_occupancy,
       srp_rank_num > peer_median_rank AS poor_rank, score_diff < -0.3 AS poor_quality,
       peer_avg_occupancy < 0.5 AS weak_timing
FROM {{score_urgency}} JOIN (
    SELECT own.listing_id, median(peer.srp_rank_num) AS peer_median_rank,
           round(avg(peer.occupancy_pct), 9) AS peer_avg_occupancy
    FROM {{peer_pairs}} GROUP BY ALL
) USING (listing_id)
WHERE urgency_label = 'INVESTIGATE'
