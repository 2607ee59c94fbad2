WITH changes AS {{price_changes}}
SELECT peer.operator_name AS competitor_operator,
       if(move.price_change < 0, 'cut', 'raise') AS own_move, count(*) AS reactions,
       count(*) FILTER (sign(reply.price_change) = sign(move.price_change)) AS followed,
       count(*) FILTER (sign(reply.price_change) = -sign(move.price_change)) AS opposed,
       count(*) FILTER (reply.price_change = 0) AS held, followed / reactions AS follow_share
FROM {{peer_pairs}}
JOIN changes AS move ON move.listing_id = own.listing_id
JOIN changes AS reply ON reply.previous_listing_id = peer.listing_id
WHERE move.price_change <> 0 GROUP BY competitor_operator, own_move
