"""Data quality checks for validated listings and their derived classes and labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    row_number,
    when,
)

from farefence.functions.features import LEAD_TIME_BUCKETS
from farefence.functions.flags import OUTSIDE_FENCE
from farefence.operators.ordering import get_top_n
from farefence.operators.profiling import count_values, describe
from farefence.schema import SNAPSHOT
from farefence.sources.literals import create_literal_df
from farefence.sources.workspace import materialize
from farefence.stages.markets import Markets
from farefence.stages.urgency import score_markets

CLASS_COLUMNS = ("day_type", "bus_category", "dtd_bucket")

# Issue name -> SQL predicate matching values that pass type validation but are still invalid.
PLAUSIBILITY_CHECKS = {
    "past_journey": "days_to_departure < 0",
    "non_positive_price": "weighted_average_price <= 0",
    "no_capacity": "total_seats <= 0",
    "seats_out_of_range": "total_seats > 0 AND available_seats NOT BETWEEN 0 AND total_seats",
    "negative_discount": "discount_amount < 0",
    "unreadable_fares": "fare_list <> '' AND fare_min_price IS NULL",
    "departure_out_of_range": "departure_mins NOT BETWEEN 0 AND 1439",
}


def find_implausible(featured: DataFrame) -> DataFrame:
    """Return one row per listing and issue that would silently distort a benchmark."""
    checks = (
        when(expr(condition), issue) for issue, condition in PLAUSIBILITY_CHECKS.items()
    )
    issue = explode(array(*checks)).alias("issue")
    check_results = featured.select(
        "listing_id", issue, "route_number", "operator_name"
    )
    return check_results.filter("issue IS NOT NULL")


def find_unparsed_departures(featured: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most frequent unparseable departure times, with parsed and failed row totals."""
    unparsed_time = expr(
        "if(departure_mins IS NULL, departure_time, NULL) AS departure_time"
    )
    counts = materialize(
        featured.groupBy(unparsed_time).agg(count("*").alias("row_count"))
    )
    parsed = counts.filter("departure_time IS NULL")
    failed = counts.dropna()
    total = expr("coalesce(sum(row_count), 0)")
    top_failures = get_top_n(
        failed, [-col("row_count"), "departure_time"], limit, "failure_rank"
    )
    return top_failures.select(
        "departure_time",
        "failure_rank",
        "row_count",
        parsed.select(total).scalar().alias("parsed_rows"),
        failed.select(total).scalar().alias("failed_rows"),
    )


def summarize_snapshot_coverage(featured: DataFrame) -> DataFrame:
    """Summarize own and competitor coverage per snapshot, including the count of past journeys."""
    return featured.groupBy(SNAPSHOT).agg(
        expr("count_if(is_own) AS own_rows"),
        expr("count_if(NOT is_own) AS competitor_rows"),
        count_distinct("route_number").alias("routes"),
        count_distinct("doj").alias("journey_dates"),
        count_distinct("operator_name").alias("operators"),
        expr("count_if(days_to_departure < 0) AS past_journey_rows"),
    )


def describe_inputs(markets: Markets) -> DataFrame:
    """Compute summary statistics for lead time (all listings) and peer count (own listings)."""
    lead_times = markets.listings.selectExpr(
        "'days_to_departure' AS measure_name",
        "days_to_departure AS value",
        "1 AS weight",
    )
    peer_counts = markets.slots().selectExpr(
        "'peer_count' AS measure_name", "peer_count AS value", "own_listings AS weight"
    )
    return describe(
        lead_times.unionByName(peer_counts), ["days_to_departure", "peer_count"]
    )


def label_columns() -> dict[str, Column]:
    """Return own-listing label columns. Quality is null unless the price is outside the fence."""
    names = ("confidence", "stage1_flag", "final_flag", "urgency_label")
    quality = when(col("stage1_flag").isin(*OUTSIDE_FENCE), col("quality_adjustment"))
    return {**{name: col(name) for name in names}, "quality_adjustment": quality}


def count_classes(markets: Markets) -> DataFrame:
    """Count and rank class, flag and label values. Lead-time buckets keep their natural order."""
    classes = {name: col(name) for name in CLASS_COLUMNS}
    labels = label_columns()
    all_buckets = create_literal_df(
        markets.listings.sparkSession,
        [
            ("dtd_bucket", label, 0, first_day)
            for label, first_day, _ in LEAD_TIME_BUCKETS
        ],
        "column_name string, column_value string, row_count bigint, first_day int",
    )
    counts = (
        count_values(markets.listings, classes)
        .unionByName(count_values(score_markets(markets), labels))
        .unionByName(all_buckets, allowMissingColumns=True)
        .groupBy("column_name", "column_value")
        .agg(
            F.sum("row_count").alias("row_count"), F.max("first_day").alias("first_day")
        )
    )
    # Window partitions stay small: each column has at most a dozen distinct values.
    column_window = Window.partitionBy("column_name")
    rank_window = column_window.orderBy("first_day", desc("row_count"), "column_value")
    return counts.withColumn("value_rank", row_number().over(rank_window)).drop(
        "first_day"
    )
