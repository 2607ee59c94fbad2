WITH gaps AS (SELECT own.listing_id, gap, peer.price FROM {{candidate_pairs}}), tried AS (
    SELECT own.listing_id, (90 + 60 * step)::INT AS window_mins, step::INT AS widenings,
           count(gap) >= 3 AS enough_peers, count(gap) AS peer_count,
           median(price) AS peer_median_price
    FROM (SELECT listing_id, unnest(range(24)) AS step
          FROM listing_history WHERE operator_name = 'Ownline') AS own
    LEFT JOIN gaps ON gaps.listing_id = own.listing_id AND gap <= 90 + 60 * step
    GROUP BY own.listing_id, step
)
SELECT * FROM tried WHERE enough_peers OR window_mins = 1470
QUALIFY widenings = min(widenings) OVER (PARTITION BY listing_id)
