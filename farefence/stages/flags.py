"""Stage 4: flag prices outside the peer IQR fence and adjust the flags for bus quality."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farefence.config import DEFAULTS, PricingConfig
from farefence.functions import flags
from farefence.functions.numeric import round_for_comparison, ratio

_ANCHORS = {
    "median": ("peer_median_price", "peer_median_price"),
    "quartiles": ("peer_q1_price", "peer_q3_price"),
}


def build_flagging_steps(
    anchor: str, multiplier: Column | float, quality_threshold: Column | float
) -> tuple[dict[str, Column], ...]:
    """Build the flag columns as ordered ``withColumns`` steps, each depending on earlier ones."""
    col = F.col
    low_anchor, high_anchor = (col(name) for name in _ANCHORS[anchor])
    lower, upper = flags.price_fence(low_anchor, high_anchor, col("iqr"), multiplier)
    return (
        {
            "iqr": round_for_comparison(col("peer_q3_price") - col("peer_q1_price")),
            "price_deviation_abs": round_for_comparison(
                col("own_price") - col("peer_median_price")
            ),
            "score_diff": round_for_comparison(
                col("own_bus_score") - col("peer_avg_bus_score")
            ),
        },
        {
            "iqr_lower_bound": lower,
            "iqr_upper_bound": upper,
            "price_deviation_pct": ratio(
                100 * col("price_deviation_abs"), col("peer_median_price")
            ),
        },
        {
            "stage1_flag": flags.fence_flag(
                col("own_price"),
                col("iqr_lower_bound"),
                col("iqr_upper_bound"),
                col("peer_count"),
            )
        },
        {
            "quality_adjustment": flags.quality_adjustment(
                col("stage1_flag"), col("score_diff"), quality_threshold
            )
        },
        {"final_flag": flags.final_flag(col("stage1_flag"), col("quality_adjustment"))},
    )


@functools.cache
def _build_steps_from_config(config: PricingConfig) -> tuple[dict[str, Column], ...]:
    return build_flagging_steps(
        config.fence_anchor, config.iqr_multiplier, config.quality_score_threshold
    )


def with_flags(benchmarks: DataFrame, config: PricingConfig = DEFAULTS) -> DataFrame:
    """Add IQR bounds, deviation from the peer median and price flags to benchmarked listings."""
    return functools.reduce(
        DataFrame.withColumns, _build_steps_from_config(config), benchmarks
    )
