"""Expressions that compare a listing's price with its peers.

Thresholds may be scalars or columns, so multiple thresholds can be evaluated in one pass.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when

from farefence.functions.numeric import round_for_comparison

OUTSIDE_FENCE = ("OVERPRICED", "UNDERPRICED")
ACTIONABLE_FLAGS = (*OUTSIDE_FENCE, "OVERPRICED_JUSTIFIED")


def confidence(peer_count: Column, high_min: int, medium_min: int) -> Column:
    """Return a benchmark's confidence level based on its peer count."""
    return (
        when(peer_count >= high_min, "High")
        .when(peer_count >= medium_min, "Medium")
        .otherwise("Low")
    )


def soft_score(*matches: Column) -> Column:
    """Count the similarity conditions that a pair of buses satisfies."""
    return sum(match.cast("int") for match in matches)


def price_fence(
    low_anchor: Column, high_anchor: Column, iqr: Column, multiplier: Column | float
) -> tuple[Column, Column]:
    """Return the lower and upper bounds, ``multiplier`` interquartile ranges beyond the anchors."""
    return round_for_comparison(low_anchor - iqr * multiplier), round_for_comparison(
        high_anchor + iqr * multiplier
    )


def fence_flag(
    price: Column, lower: Column, upper: Column, peer_count: Column
) -> Column:
    """Classify a price against its fence. A price equal to either bound is ``OK``."""
    rounded_price = round_for_comparison(price)
    return (
        when(price.isNull() | lower.isNull(), "NO_DATA")
        .when(peer_count == 0, "NO_PEERS")
        .when(rounded_price > upper, "OVERPRICED")
        .when(rounded_price < lower, "UNDERPRICED")
        .otherwise("OK")
    )


def quality_adjustment(
    flag: Column, score_diff: Column, threshold: Column | float
) -> Column:
    """Label whether the quality score difference explains a price outside the fence."""
    return (
        when(~flag.isin(*OUTSIDE_FENCE), "N/A")
        .when(score_diff.isNull(), "Score_Unavailable")
        .when((flag == "OVERPRICED") & (score_diff > threshold), "Quality_Justified")
        .when((flag == "UNDERPRICED") & (score_diff < -threshold), "Quality_Consistent")
        .otherwise("Not_Justified")
    )


def final_flag(flag: Column, adjustment: Column) -> Column:
    """Return ``OVERPRICED_JUSTIFIED`` if quality justifies the premium, else the fence flag."""
    return when(adjustment == "Quality_Justified", "OVERPRICED_JUSTIFIED").otherwise(
        flag
    )
