"""Evaluate pricing experiments that split a listing's seats into lots with different fares."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, sqrt, stddev, when

from farefence.functions.numeric import round_for_comparison


def aggregate_trial_arms(trials: DataFrame) -> DataFrame:
    """Sum seats ``offered``, seats ``sold`` and revenue (``takings``) per listing and ``change_pct``.

    Invalid and duplicate lot records are dropped before aggregation.
    """
    return (
        trials.select(
            "lot_id", "listing_id", "change_pct", "fare", "seats_offered", "seats_sold"
        )
        .dropna(subset=["listing_id", "change_pct"])
        .filter("fare > 0 AND fare < double('inf')")
        .filter("seats_offered > 0 AND seats_sold BETWEEN 0 AND seats_offered")
        .distinct()
        .groupBy("listing_id", "change_pct")
        .agg(
            F.sum(col("seats_offered").cast("double")).alias("offered"),
            F.sum(col("seats_sold").cast("double")).alias("sold"),
            expr("sum(fare * seats_sold) AS takings"),
        )
    )


def compare_with_control(trials: DataFrame, scored: DataFrame) -> DataFrame:
    """Compute the revenue-per-seat uplift over the control arm by urgency label and fare change."""
    revenue_per_seat = col("takings") / col("offered")
    control_yield = F.max(when(col("change_pct") == 0, revenue_per_seat))
    return (
        aggregate_trial_arms(trials)
        .withColumn("control", control_yield.over(Window.partitionBy("listing_id")))
        .filter("change_pct <> 0 AND control IS NOT NULL")
        .withColumn("gain", revenue_per_seat - col("control"))
        .join(scored.select("listing_id", "urgency_label"), "listing_id")
        .groupBy("urgency_label", "change_pct")
        .agg(
            count("*").alias("listings"),
            round_for_comparison(avg("control")).alias("control_yield"),
            round_for_comparison(avg("gain")).alias("mean_gain"),
            round_for_comparison(stddev("gain") / sqrt(count("*"))).alias(
                "gain_std_error"
            ),
        )
    )
