"""Single-pass approximate aggregations over the full history, with bounded memory per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    trunc,
    xxhash64,
)

from farefence.schema import PRICE, SNAPSHOT, TRIP_KEY
from farefence.sources.literals import create_literal_df

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_DISTINCT_REGISTER_BITS = 14
# Tracking this many items keeps the frequency error below 0.05 percent of the row count.
_TRACKED_OPERATORS = 10_000


def _estimate_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    estimates = percentile_approx(column, list(quantiles.values()), _QUANTILE_ACCURACY)
    aggregated = df.groupBy(*keys).agg(
        count("*").alias("listings"), estimates.alias("estimates")
    )
    quantile_exprs = (
        f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)
    )
    return aggregated.selectExpr(*keys, "listings", *quantile_exprs)


def estimate_price_quartiles(featured: DataFrame) -> DataFrame:
    """Estimate competitor price quartiles per route, coach category and day type."""
    return _estimate_quantiles(
        featured.filter("NOT is_own"),
        ["route_number", "bus_category", "day_type"],
        PRICE,
        {"q1_price": 0.25, "median_price": 0.5, "q3_price": 0.75},
    )


def estimate_occupancy_thresholds(featured: DataFrame) -> DataFrame:
    """Estimate low, high and nearly full occupancy thresholds per quarter and lead time bucket."""
    non_null = featured.dropna(subset=["occupancy_pct", "dtd_bucket"])
    return _estimate_quantiles(
        non_null.withColumn("quarter_start", trunc(SNAPSHOT, "quarter")),
        ["quarter_start", "dtd_bucket"],
        "occupancy_pct",
        {
            "occupancy_low": 0.25,
            "occupancy_high": 0.75,
            "occupancy_consider_raise": 0.9,
        },
    )


def estimate_distinct_counts(listings: DataFrame) -> DataFrame:
    """Estimate distinct operators, routes and trips per extraction month and overall (``all``)."""
    entity_keys = {
        "operators": ["operator_name"],
        "routes": ["route_number"],
        "trips": TRIP_KEY,
    }
    sketches = (
        hll_sketch_agg(xxhash64(*columns), _DISTINCT_REGISTER_BITS).alias(name)
        for name, columns in entity_keys.items()
    )
    monthly = (
        listings.filter(isnotnull(SNAPSHOT))
        .groupBy(trunc(SNAPSHOT, "MM").alias("month"))
        .agg(count("*").alias("listings"), *sketches)
        .withColumn(
            "period_name", expr("explode(array(date_format(month, 'yyyy-MM'), 'all'))")
        )
    )
    default_total = create_literal_df(
        listings.sparkSession, [("all", 0)], "period_name string, listings long"
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in entity_keys
    )
    by_period = monthly.unionByName(default_total, allowMissingColumns=True).groupBy(
        "period_name"
    )
    return by_period.agg(F.sum("listings").alias("listings"), *estimates)


def estimate_frequent_operators(
    featured: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Estimate the most frequent operators (heavy hitters) per coach category.

    Includes every operator with at least ``min_share`` of the listings, and none with less than
    half that share.
    """
    top_k = int(2 / min_share)
    frequent = expr(f"approx_top_k(operator_name, {top_k}, {_TRACKED_OPERATORS})")
    return (
        featured.groupBy("bus_category")
        .agg(count("*").alias("category_listings"), frequent.alias("frequent"))
        .selectExpr("*", "inline(frequent) AS (operator_name, estimated_listings)")
        .filter(
            col("estimated_listings") >= 0.75 * min_share * col("category_listings")
        )
        .select(
            "bus_category", "operator_name", "category_listings", "estimated_listings"
        )
    )
