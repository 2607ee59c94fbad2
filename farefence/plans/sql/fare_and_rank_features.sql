WITH pieces AS (
    SELECT listing_id,
           [[regexp_replace(piece, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
               FOR piece IN cut]
            FOR cut IN [string_split(srp_rank, '/'), string_split(fare_list, '-'),
                        string_split(discounted_prices, '-')]] AS texts
    FROM listing_history
), numbers AS (
    SELECT listing_id,
           [[CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                   AND isfinite(try_cast(text AS DOUBLE)) THEN text::DOUBLE END FOR text IN cut]
            FOR cut IN [texts[1], [t FOR t IN texts[2] IF t <> ''],
                        [t FOR t IN texts[3] IF t <> '']]] AS n
    FROM pieces
)
SELECT listing_id, n[1][1] AS srp_rank_num, n[1][2] AS srp_total_listings,
       CASE WHEN list_count(n[2]) = len(n[2]) THEN list_min(n[2]) END AS fare_min_price,
       coalesce(CASE WHEN list_count(n[3]) = len(n[3]) THEN list_min(n[3]) END, 0)
           AS discounted_min_price,
       if(fare_min_price IS NOT NULL AND discounted_min_price > 0,
          fare_min_price - discounted_min_price, 0) AS discount_amount
FROM numbers
