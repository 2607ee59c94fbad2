WITH grid AS (
    SELECT *, unnest([0.1, 0.3, 0.5, 0.7])::DOUBLE AS quality
    FROM (SELECT unnest([0.5, 1, 1.5, 2, 2.5, 3])::DOUBLE AS multiplier)
), verdicts AS (
    SELECT listing_id, last(verdict ORDER BY reviewed_at, review_id) AS verdict
    FROM price_reviews WHERE verdict IN ('too_high', 'fair', 'too_low') GROUP BY listing_id
), benchmarks AS (
    SELECT *, unnest((SELECT list(grid) FROM grid), recursive := true)
    FROM {{summarize_peers}} JOIN verdicts USING (listing_id) WHERE peer_count > 0
), per_verdict AS (
    SELECT multiplier, quality, count(*) AS n,
           count(*) FILTER (verdict = CASE final_flag WHEN 'OVERPRICED' THEN 'too_high'
                                           WHEN 'UNDERPRICED' THEN 'too_low' ELSE 'fair' END)
                                               AS hits
    FROM {{flags_from_benchmarks}} GROUP BY multiplier, quality, verdict
)
SELECT multiplier AS iqr_multiplier, quality AS quality_score_threshold,
       coalesce(sum(n), 0)::BIGINT AS reviewed, coalesce(sum(hits), 0)::BIGINT AS agreed,
       round(avg(hits / n), 9) AS balanced_accuracy,
       row_number() OVER (ORDER BY balanced_accuracy DESC, multiplier, quality) = 1 AS is_best
FROM grid LEFT JOIN per_verdict USING (multiplier, quality) GROUP BY multiplier, quality
