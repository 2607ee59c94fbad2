WITH trimmed AS (
    SELECT listing_id, drop_id,
           regexp_replace(COLUMNS(* EXCLUDE (listing_id, drop_id)),
                          '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
    FROM raw_listings
), cells AS (
    SELECT *, CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                   THEN try_cast(text AS DOUBLE) END AS number,
           CASE WHEN NOT regexp_full_match(
                    text, '(\d\d[-/]\d\d[-/]\d{4}|\d{4}-\d\d-\d\d)( \d\d:\d\d:\d\d)?') THEN NULL
                WHEN text[5] = '-' THEN try_strptime(text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
                WHEN name = 'doj' THEN try_strptime(
                    text, ['%d/%m/%Y', '%d-%m-%Y', '%d/%m/%Y %H:%M:%S', '%d-%m-%Y %H:%M:%S'])
                ELSE try_strptime(
                    text, ['%m/%d/%Y', '%m-%d-%Y', '%m/%d/%Y %H:%M:%S', '%m-%d-%Y %H:%M:%S'])
           END AS moment
    FROM trimmed UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (listing_id, drop_id))))
), readings AS (
    SELECT listing_id, drop_id, map_from_entries(list((name, {
        text: if(text IS NULL OR text IN ('NA', 'na', 'N/A', 'n/a', 'n.a.', 'N.A.', 'none', 'None',
                                          'null', 'NULL', 'NaN', 'nan', '#N/A', '<NA>'), '', text),
        flag: coalesce(lower(text) IN ('1', 'true'), false),
        number: if(isfinite(number), number, NULL),
        whole: coalesce(try_cast(trunc(number) AS BIGINT), 0),
        moment: if(year(moment) BETWEEN 1678 AND 2261, moment, NULL)
    }))) AS cell
    FROM cells GROUP BY ALL
)
SELECT listing_id, drop_id,
       cell['route_number'].text AS route_number,
       cell['date_of_extraction'].moment AS date_of_extraction,
       cell['departure_date'].text AS departure_date,
       cell['srp_rank'].text AS srp_rank,
       cell['operator_name'].text AS operator_name,
       cell['bus_type'].text AS bus_type,
       cell['is_ac'].flag AS is_ac,
       cell['is_seater'].flag AS is_seater,
       cell['is_sleeper'].flag AS is_sleeper,
       cell['departure_time'].text AS departure_time,
       cell['arrival_time'].text AS arrival_time,
       cell['journey_duration_min'].number AS journey_duration_min,
       cell['doj'].moment AS doj,
       cell['fare_list'].text AS fare_list,
       cell['discounted_prices'].text AS discounted_prices,
       cell['weighted_average_price'].number AS weighted_average_price,
       cell['seat_prices'].text AS seat_prices,
       cell['available_seats'].whole AS available_seats,
       cell['total_seats'].whole AS total_seats,
       cell['available_window_seats'].whole AS available_window_seats,
       cell['available_single_seats'].whole AS available_single_seats,
       cell['available_aisle_seats'].whole AS available_aisle_seats,
       cell['available_upper_seats'].whole AS available_upper_seats,
       cell['available_lower_seats'].whole AS available_lower_seats,
       cell['bp_count'].number AS bp_count,
       cell['dp_count'].number AS dp_count,
       cell['total_ratings'].number AS total_ratings,
       cell['number_of_reviews'].whole AS number_of_reviews,
       cell['bus_score'].number AS bus_score,
       cell['is_seat_layout_available'].flag AS is_seat_layout_available,
       cell['is_live_tracking_available'].flag AS is_live_tracking_available,
       cell['is_m_ticket_enabled'].flag AS is_m_ticket_enabled
FROM readings
