-- Every own listing with each of its peers.
WITH candidates AS {{candidate_pairs}}
SELECT *, (own.rating_band = peer.rating_band)::INT + (own.review_tier = peer.review_tier)::INT
              AS soft_score
FROM {{peers_among_candidates}}
