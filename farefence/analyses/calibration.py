"""Compare and calibrate pricing thresholds."""

import functools
import itertools
import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    when,
)

from farefence.config import DEFAULTS, PricingConfig
from farefence.functions import features, flags
from farefence.functions.numeric import round_for_comparison
from farefence.operators.ordering import get_top_n
from farefence.sources.literals import create_literal_df
from farefence.stages.features import with_row_features
from farefence.stages.flags import build_flagging_steps
from farefence.stages.markets import Markets
from farefence.stages.urgency import score_markets, summary_metrics

log = logging.getLogger(__name__)

FENCE_MULTIPLIERS = tuple(quarters / 4 for quarters in range(2, 41))
TUNED_MULTIPLIERS = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0)
TUNED_QUALITY_THRESHOLDS = (0.1, 0.3, 0.5, 0.7)
VERDICTS = ("too_high", "fair", "too_low")


def compare_scenarios(
    listings: DataFrame, scenarios: Mapping[str, PricingConfig]
) -> DataFrame:
    """Compute the executive summary of the same listings under each named config.

    All scenarios run in one query plan, so those with the same operator reuse shuffles.
    """
    if not scenarios:
        return compare_scenarios(listings, {"": DEFAULTS}).limit(0)
    operators = sorted({config.our_operator for config in scenarios.values()})
    matched = listings.filter(col("operator_name").isin(operators)).select(
        "operator_name"
    )
    present_operators = {name for (name,) in matched.distinct().collect()}

    @functools.cache
    def get_markets(operator: str, price_column: str) -> Markets:
        config = PricingConfig(our_operator=operator, price_column=price_column)
        df = listings if operator in present_operators else listings.limit(0)
        return Markets.of(with_row_features(df, config), config)

    summaries = []
    for name, config in scenarios.items():
        if config.our_operator not in present_operators:
            log.warning(
                "Threshold set %r: %r has no listings", name, config.our_operator
            )
        markets = replace(
            get_markets(config.our_operator, config.price_column), config=config
        )
        is_weekend = features.day_type(col("doj"), config.weekend_days) == "Weekend"
        summaries.append(
            score_markets(markets).agg(
                lit(name).alias("config_name"),
                *summary_metrics(),
                count_if(is_weekend).alias("weekend_listings"),
            )
        )
    return functools.reduce(DataFrame.unionByName, summaries)


def calibrate_fence_multipliers(
    benchmarks: DataFrame,
    config: PricingConfig = DEFAULTS,
    max_flagged_percent: int = 10,
    multipliers: Sequence[float] = FENCE_MULTIPLIERS,
) -> DataFrame:
    """Find the lowest multiplier that meets ``max_flagged_percent`` per quarter and bus category.

    A wider fence never flags more listings, so listings are pre-aggregated by the lowest multiplier
    that leaves them unflagged. Only those counts are evaluated against every multiplier.
    """
    group_keys = ["quarter_start", "bus_category"]
    median = col("peer_median_price")
    sorted_multipliers = lit(sorted(multipliers))

    def is_within_fence(multiplier: Column | float) -> Column:
        fence = flags.price_fence(median, median, col("iqr"), multiplier)
        return flags.fence_flag(col("own_price"), *fence, col("peer_count")) == "OK"

    min_passing_multiplier = aggregate(
        sorted_multipliers,
        lit(None).cast("double"),
        lambda acc, multiplier: coalesce(
            acc, when(is_within_fence(multiplier), multiplier)
        ),
    )
    histogram = (
        benchmarks.filter(col("peer_count") >= config.min_peer_group)
        .filter("date_of_extraction IS NOT NULL")
        .withColumn(
            "iqr", round_for_comparison(col("peer_q3_price") - col("peer_q1_price"))
        )
        .withColumn("quarter_start", trunc("date_of_extraction", "quarter"))
        .withColumn("cleared_at", min_passing_multiplier)
        .groupBy(*group_keys, "cleared_at")
        .agg(
            count("*").alias("rows"),
            count_if(~is_within_fence(config.iqr_multiplier)).alias("now"),
        )
    )
    trials = (
        histogram.withColumn("multiplier", explode(sorted_multipliers))
        .groupBy(*group_keys, "multiplier")
        .agg(
            F.sum("rows").alias("listings"),
            F.sum("now").alias("flagged_before"),
            expr("sum(if(cleared_at <= multiplier, 0, rows)) AS flagged"),
        )
    )
    qualifying = expr(
        f"if(100 * flagged <= {max_flagged_percent} * listings, multiplier, NULL)"
    )
    return trials.groupBy(*group_keys).agg(
        F.max("listings").alias("listings"),
        F.min(qualifying).alias("iqr_multiplier"),
        F.max("flagged_before").alias("flagged_before"),
        min_by("flagged", qualifying).alias("flagged_after"),
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest valid verdict for each listing."""
    valid_reviews = reviews.filter(col("verdict").isin(*VERDICTS))
    latest_verdict = max_by("verdict", struct("reviewed_at", "review_id"))
    return valid_reviews.groupBy("listing_id").agg(latest_verdict.alias("verdict"))


def score_against_verdicts(
    benchmarks: DataFrame,
    reviews: DataFrame,
    multipliers: Sequence[float] = TUNED_MULTIPLIERS,
    quality_thresholds: Sequence[float] = TUNED_QUALITY_THRESHOLDS,
) -> DataFrame:
    """Grid-search multipliers and quality thresholds by balanced accuracy on analyst verdicts."""
    param_columns = ["iqr_multiplier", "quality_score_threshold"]
    trials = (
        benchmarks.filter("peer_count > 0")
        .join(get_latest_verdicts(reviews), "listing_id")
        .withColumn("iqr_multiplier", explode(lit(list(multipliers))))
        .withColumn("quality_score_threshold", explode(lit(list(quality_thresholds))))
    )
    steps = build_flagging_steps("median", *(col(name) for name in param_columns))
    prediction_sql = (
        "decode(final_flag, 'OVERPRICED', 'too_high', 'UNDERPRICED', 'too_low', 'fair')"
    )
    accuracies = (
        functools.reduce(DataFrame.withColumns, steps, trials)
        .groupBy(*param_columns, "verdict")
        .agg(
            count("*").alias("given"),
            expr(f"count_if(verdict = {prediction_sql}) AS hits"),
        )
        .groupBy(*param_columns)
        .agg(
            F.sum("given").alias("reviewed"),
            F.sum("hits").alias("agreed"),
            round_for_comparison(expr("avg(hits / given)")).alias("balanced_accuracy"),
        )
    )
    pairs = list(itertools.product(multipliers, quality_thresholds))
    param_grid = create_literal_df(
        benchmarks.sparkSession,
        pairs,
        "iqr_multiplier double, quality_score_threshold double",
    )
    scores = param_grid.join(accuracies, param_columns, "left").fillna(
        0, ["reviewed", "agreed"]
    )
    ranked = get_top_n(
        scores, [-col("balanced_accuracy"), *param_columns], len(pairs), "place"
    )
    return ranked.withColumn("is_best", col("place") == 1).drop("place")
