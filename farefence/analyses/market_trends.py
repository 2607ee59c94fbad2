"""Price levels, demand and market structure across the full history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    log,
    max_by,
    min_by,
    struct,
    trunc,
    when,
)

from farefence.analyses.trips import Trips, recency
from farefence.config import DEFAULTS, PricingConfig
from farefence.functions.numeric import round_for_comparison, ratio, share_of
from farefence.operators.quantiles import exact_quantiles
from farefence.operators.skew import SaltSpec, find_hot_keys, salted_join
from farefence.schema import MARKET_KEY, PRICE, SNAPSHOT, TRIP_KEY
from farefence.sources.workspace import materialize

LAST_MINUTE_DAYS = 7
_THURSDAY = 3
_MEDIAN_PRICE = {"median_price": 0.5}


def compute_monthly_trends(featured: DataFrame) -> DataFrame:
    """Compare own and competitor median prices per route, coach category and month."""
    keys = ["route_number", "bus_category"]
    month = col("month_start")
    dated = featured.filter(isnotnull(SNAPSHOT)).withColumn(
        "month_start", trunc(SNAPSHOT, "MM")
    )
    medians = exact_quantiles(
        dated,
        [*keys, "month_start", "is_own"],
        PRICE,
        _MEDIAN_PRICE,
        also=[_listing_count()],
    )
    monthly = medians.groupBy(*keys, "month_start").agg(
        expr("sum(if(is_own, listings, 0)) AS own_rows"),
        expr("sum(if(is_own, 0, listings)) AS competitor_rows"),
        expr("max(if(is_own, median_price, NULL)) AS own_median"),
        expr("max(if(is_own, NULL, median_price)) AS competitor_median"),
    )
    window = Window.partitionBy(*keys).orderBy(month)
    competitor_median = col("competitor_median")
    is_consecutive = add_months(lag(month).over(window), 1) == month
    previous_median = when(is_consecutive, lag(competitor_median).over(window))
    return monthly.withColumns(
        {
            "price_index": ratio(col("own_median"), competitor_median),
            "market_month_ratio": ratio(competitor_median, previous_median),
        }
    )


def compute_lead_time_curve(
    featured: DataFrame, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Aggregate own and competitor occupancy, price and discounts by days to departure."""
    occupancy = col("occupancy_pct")
    curve = exact_quantiles(
        featured.filter("dtd_bucket IS NOT NULL"),
        ["route_number", "is_own", "day_type", "dtd_bucket"],
        PRICE,
        _MEDIAN_PRICE,
        also=[
            _listing_count(),
            avg(occupancy).alias("avg_occupancy"),
            share_of(occupancy < config.occupancy_low).alias("low_occupancy_share"),
            share_of(occupancy > config.occupancy_high).alias("high_occupancy_share"),
            share_of(col("discount_amount") > 0).alias("discount_share"),
        ],
    )
    return curve.selectExpr("* EXCEPT (discount_share)", "discount_share")


def compute_weekday_patterns(featured: DataFrame) -> DataFrame:
    """Aggregate fares and occupancy by day of week, with a Monday-Thursday fare baseline."""
    keys = ["route_number", "bus_category"]
    weekday = F.weekday("doj")
    # Midweek rows belong to both their own weekday and the baseline group (null weekday_number).
    groups = when(weekday <= _THURSDAY, array(weekday, lit(None))).otherwise(
        array(weekday)
    )
    weekday_stats = exact_quantiles(
        featured.withColumn("weekday_number", explode(groups)),
        [*keys, "weekday_number"],
        PRICE,
        _MEDIAN_PRICE,
        also=[_listing_count(), avg("occupancy_pct").alias("avg_occupancy")],
    )
    baseline = expr("max(if(weekday_number IS NULL, median_price, NULL))")
    return (
        weekday_stats.withColumn(
            "midweek_median", baseline.over(Window.partitionBy(*keys))
        )
        .filter("weekday_number IS NOT NULL")
        .select(
            *keys,
            "weekday_number",
            "listings",
            "median_price",
            "avg_occupancy",
            "midweek_median",
            ratio(col("median_price"), col("midweek_median")).alias("price_ratio"),
        )
    )


def _listing_count() -> Column:
    return count("*").alias("listings")


def compute_seat_share(
    listings: DataFrame, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Compute own seat share, market leader and concentration (HHI) per route and journey month."""
    keys = ["route_number", "month_start"]
    operator_seats = (
        listings.filter(isnotnull(SNAPSHOT))
        .groupBy(*TRIP_KEY)
        .agg(max_by("total_seats", recency()).alias("seats"))
        .filter("seats > 0")
        .withColumn("month_start", trunc("doj", "MM"))
        .groupBy(*keys, "operator_name")
        .agg(F.sum("seats").alias("seats"))
    )
    seats = col("seats")
    offered_seats = F.sum("seats")
    own_seats = when(col("operator_name") == config.our_operator, seats).otherwise(0)
    return operator_seats.groupBy(*keys).agg(
        offered_seats.alias("offered_seats"),
        count("*").alias("operators"),
        (F.sum(own_seats) / offered_seats).alias("own_share"),
        min_by("operator_name", struct(-seats, "operator_name")).alias("leader_name"),
        (F.max(seats) / offered_seats).alias("leader_share"),
        (F.sum(seats**2) / offered_seats**2).alias("concentration"),
    )


def profile_strategies(featured: DataFrame, min_observations: int = 10) -> DataFrame:
    """Profile each operator's pricing strategy. Price level is ``log(price / market median)``."""
    feature_columns = (
        "bus_category",
        "day_type",
        "days_to_departure",
        "discount_amount",
    )
    observations = materialize(
        Trips.of(featured, [PRICE, *feature_columns])
        .with_neighbours(PRICE)
        .select(
            "listing_id",
            "operator_name",
            *feature_columns,
            struct(*MARKET_KEY).alias("market"),
            expr(f"if({PRICE} > 0, {PRICE}, NULL) AS price"),
            expr(f"{PRICE} <> previous.{PRICE} AS changed"),
        )
    )
    hot_keys = find_hot_keys(observations, ["market"])
    medians = exact_quantiles(
        observations, ["market"], "price", _MEDIAN_PRICE, hot=hot_keys
    )
    with_medians = salted_join(
        observations, medians, ["market"], SaltSpec(hot_keys, ["listing_id"])
    )
    level = log("price") - log("median_price")

    def compute_lift(condition: Column) -> Column:
        return round_for_comparison(
            avg(when(condition, level)) - avg(when(~condition, level))
        )

    profiles = with_medians.groupBy("operator_name").agg(
        count("price").alias("observations"),
        round_for_comparison(avg(level)).alias("price_level"),
        share_of(expr("if(price > 0, discount_amount > 0, NULL)")).alias(
            "discount_share"
        ),
        compute_lift(col("day_type") == "Weekend").alias("weekend_lift"),
        compute_lift(col("days_to_departure") <= LAST_MINUTE_DAYS).alias("late_lift"),
        share_of(col("changed")).alias("change_share"),
    )
    return profiles.filter(col("observations") >= min_observations)
