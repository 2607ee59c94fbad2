-- The own rows of `listings`, flagged against their rows in `pairs` under the default thresholds.
WITH benchmarks AS (
    SELECT *, 1.5::DOUBLE AS multiplier, 0.3::DOUBLE AS quality FROM {{benchmarks_from_pairs}}
)
SELECT * FROM {{flags_from_benchmarks}}
