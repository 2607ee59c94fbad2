"""Jobs that analyze price, flag and operator history in the listing archive."""

from pyspark.sql import DataFrame, SparkSession

from farefence.analyses import market_trends, sketches, trips
from farefence.config import DEFAULTS, PricingConfig
from farefence.plans import archive
from farefence.schema import LISTING_KEY
from farefence.sources import tables
from farefence.sources.workspace import materialize


def _materialize_own_trips(
    spark: SparkSession, data_dir: str, config: PricingConfig, *columns: str
) -> DataFrame:
    scored = archive.scored(
        spark, data_dir, config, carry=["operator_name", "bus_type"]
    )
    return materialize(scored.select("listing_id", *LISTING_KEY, *columns))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each trip's price changes and seats sold between snapshots."""
    return trips.track_prices(tables.listing_history(spark, data_dir))


def flag_transitions(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Report our flag transitions between consecutive snapshots and whether the price changed."""
    own_trips = _materialize_own_trips(
        spark, data_dir, config, "own_price", "final_flag"
    )
    return trips.count_flag_transitions(own_trips)


def mispricing_streaks(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Find our trips that remain overpriced or underpriced across consecutive snapshots."""
    own_trips = _materialize_own_trips(
        spark, data_dir, config, "stage1_flag", "price_deviation_pct"
    )
    return trips.find_streaks(own_trips)


def snapshot_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips added, removed or repriced between consecutive snapshots."""
    return trips.compare_pages(tables.listing_history(spark, data_dir))


def competitor_price_reactions(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Measure which competitors follow our price changes by their next snapshot."""
    return trips.count_reactions(archive.markets(spark, data_dir, config))


def monthly_price_trend(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Compute the monthly trend of our prices relative to competitors."""
    return market_trends.compute_monthly_trends(
        archive.featured(spark, data_dir, config)
    )


def booking_curve(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Summarize occupancy, prices and discounts by booking lead time."""
    return market_trends.compute_lead_time_curve(
        archive.featured(spark, data_dir, config), config
    )


def weekday_price_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fares and demand by day of week to validate the weekend definition."""
    return market_trends.compute_weekday_patterns(
        archive.featured(spark, data_dir, DEFAULTS)
    )


def route_market_share(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Compute our seat share, the market leader and market concentration per route and month."""
    return market_trends.compute_seat_share(
        tables.listing_history(spark, data_dir), config
    )


def operator_strategy_profile(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Profile each operator's price level, discounts, and weekend and last-minute pricing."""
    return market_trends.profile_strategies(archive.featured(spark, data_dir, config))


def approx_route_price_quartiles(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Estimate competitors' price quartiles per route, coach category and day type."""
    return sketches.estimate_price_quartiles(archive.featured(spark, data_dir, config))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of operators, routes and trips per month and overall."""
    return sketches.estimate_distinct_counts(tables.listing_history(spark, data_dir))


def approx_frequent_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the operators with at least 1% of a coach category's listings."""
    return sketches.estimate_frequent_operators(
        archive.featured(spark, data_dir, DEFAULTS)
    )
