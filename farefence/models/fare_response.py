"""Estimate price elasticity of demand from fare trials and use it to recommend fares.

A relative fare change c multiplies sales of the unsold seats by 1 - elasticity * c, so revenue is
maximised at c = (1 - elasticity) / (2 * elasticity). Elasticity is modelled as linear in a few
listing features. Trials randomise fares within a listing, so comparing its arms identifies the
causal effect, which historical prices and occupancies cannot.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from farefence.analyses.fare_trials import aggregate_trial_arms
from farefence.analyses.reports import filter_actionable

# SQL expressions for the model features. Each is bounded so a badly scraped value cannot dominate.
ELASTICITY_FEATURES = (
    "1d",
    "double(day_type = 'Weekend')",
    "sqrt(least(greatest(coalesce(days_to_departure, 14), 0), 60) / 60)",
    "least(greatest(coalesce(score_diff, 0), -1), 1)",
    "least(greatest(coalesce(price_deviation_pct, 0) / 100, -0.5d), 0.5d)",
)

# Without trials, the target fare is the peer median plus this relative premium per score point.
_PREMIUM_PER_POINT = 0.2
# Ridge penalty that shrinks the elasticity toward 1, where no fare change increases revenue.
_SHRINKAGE = 1.0
_MIN_ELASTICITY = 0.01


@dataclass(frozen=True)
class FareResponse:
    """Fitted coefficients for ``ELASTICITY_FEATURES`` and the seat sell-through rate."""

    weights: Sequence[float]
    sell_through: float


def fit_response(trials: DataFrame, scored: DataFrame) -> FareResponse | None:
    """Fit the elasticity model by weighted least squares over all trial listings.

    The normal equations are built in a single aggregation. Returns None if data is insufficient.
    """
    arms = aggregate_trial_arms(trials).withColumn("c", col("change_pct") / 100)
    listing_stats = arms.groupBy("listing_id").agg(
        expr("sum(offered * c) / sum(offered) AS mean_c"),
        expr("sum(offered * c * c) / sum(offered) AS mean_square"),
        expr("sum(sold * c) AS sold_c"),
        *(F.sum(name).alias(name) for name in ("sold", "offered")),
    )
    # In expectation, a listing's sales shift toward its cheaper arms equals elasticity * leverage.
    leverage = "sold * (mean_square - mean_c * mean_c)"
    sales_shift = "(sold * mean_c - sold_c)"
    gram_sql = ", ".join(
        f"sum({leverage} * {a} * {b})"
        for a in ELASTICITY_FEATURES
        for b in ELASTICITY_FEATURES
    )
    totals = listing_stats.join(scored, "listing_id").selectExpr(
        f"array({gram_sql}) AS gram",
        f"array({', '.join(f'sum({sales_shift} * {feature})' for feature in ELASTICITY_FEATURES)}) AS moments",
        "try_divide(sum(sold), sum(offered)) AS sell_through",
    )
    gram, moments, sell_through = totals.first()
    if (gram[0] or 0) < _SHRINKAGE:
        return None
    penalty = _SHRINKAGE * np.eye(len(ELASTICITY_FEATURES))
    weights = np.linalg.solve(
        np.reshape(gram, penalty.shape) + penalty, moments + penalty[0]
    )
    return FareResponse(weights.tolist(), sell_through)


def recommend_fares(
    scored: DataFrame, response: FareResponse | None, max_change: float = 0.2
) -> DataFrame:
    """Recommend a fare for each flagged listing and estimate the revenue gain.

    The fare moves toward the optimum by a fraction of at most ``max_change``. Cuts stop at the
    sell-out price, and a premium justified by quality is never cut. ``basis`` is ``trials`` when
    the elasticity model is used. With no model, or a non-positive fare, it is ``market``: the
    target is then the quality-adjusted peer median and the expected gain is null.
    """
    price = col("own_price")
    median = col("peer_median_price")
    elasticity = col("elasticity")
    fair_price = when(
        median > 0, median * (1 + _PREMIUM_PER_POINT * expr(ELASTICITY_FEATURES[3]))
    )
    fitted_elasticity = sell_through = lit(None).cast("double")
    if response:
        terms = (
            expr(feature) * w
            for feature, w in zip(ELASTICITY_FEATURES, response.weights, strict=True)
        )
        fitted_elasticity = when(price > 0, greatest(sum(terms), lit(_MIN_ELASTICITY)))
        sell_through = lit(response.sell_through)

    optimal_change = greatest((1 - elasticity) / 2, 1 - 1 / sell_through) / elasticity
    target_change = coalesce(
        optimal_change, try_divide(fair_price, price) - 1, lit(0.0)
    )
    min_change = when(col("final_flag") == "OVERPRICED_JUSTIFIED", 0.0).otherwise(
        -max_change
    )
    change = col("change")
    recommended_price = col("recommended_price")
    gain = (1 + change) * (1 - elasticity * change) - 1
    unsold_seats = greatest("available_seats", lit(0))
    return (
        filter_actionable(scored)
        .withColumn("elasticity", fitted_elasticity)
        .withColumn(
            "change", least(greatest(target_change, min_change), lit(max_change))
        )
        .withColumn(
            "recommended_price",
            coalesce(when(price > 0, price * (1 + change)), fair_price, price),
        )
        .select(
            "listing_id",
            "route_number",
            "final_flag",
            "urgency_label",
            price,
            median,
            "score_diff",
            col("occupancy_pct").alias("current_occupancy"),
            when(elasticity.isNull(), "market").otherwise("trials").alias("basis"),
            elasticity,
            recommended_price,
            when(recommended_price < price, "cut")
            .when(recommended_price > price, "raise")
            .otherwise("hold")
            .alias("price_move"),
            (100 * gain).alias("expected_gain_pct"),
            (gain * price * sell_through * unsold_seats).alias("expected_gain"),
        )
    )
