"""Jobs for alternative price benchmarks and threshold calibration."""

from pyspark.sql import DataFrame, SparkSession

from farefence.analyses import (
    benchmarks,
    calibration,
    every_operator,
    matching,
    sketches,
)
from farefence.config import DEFAULTS, PricingConfig
from farefence.plans import archive
from farefence.sources import tables


def quartile_fence_flags(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Flag our prices using Tukey's fences and report where the median-based fences disagree."""
    return benchmarks.compare_fences(
        archive.load_benchmarks(spark, data_dir, config), config
    )


def soft_weighted_benchmark(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Benchmark our prices, weighting peers by similarity in rating and review volume."""
    return benchmarks.weight_by_similarity(archive.markets(spark, data_dir, config))


def similar_rating_benchmark(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Benchmark our prices against similarly rated peers only."""
    return benchmarks.restrict_to_similar_ratings(
        archive.markets(spark, data_dir, config)
    )


def cheapest_fare_flags(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Run the price check on the lowest available fare instead of the weighted average."""
    return benchmarks.flag_lowest_fares(
        archive.featured(spark, data_dir, config), config
    )


def overnight_peers(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Flag our prices with night buses matched across midnight."""
    return benchmarks.match_across_midnight(
        archive.featured(spark, data_dir, config), config
    )


def nearby_date_peers(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Flag our prices against competitors with a journey date within three days."""
    return benchmarks.match_nearby_dates(
        archive.featured(spark, data_dir, config), config
    )


def widen_until_enough_peers(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Expand our listings' departure windows until each has enough peers or spans the day."""
    return benchmarks.expand_peer_windows(archive.markets(spark, data_dir, config))


def all_operator_flags(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Run the price check for every operator against all others."""
    return every_operator.flag_every_operator(
        archive.featured(spark, data_dir, config), config
    )


def market_price_position(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Rank each of our prices among comparable same-day buses and find the nearest departure."""
    return matching.compute_market_position(archive.markets(spark, data_dir, config))


def threshold_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of every stored threshold configuration on the same listings."""
    scenarios = tables.pricing_configs(spark, data_dir)
    return calibration.compare_scenarios(
        tables.listing_history(spark, data_dir), scenarios
    )


def recalibrate_fence_multiplier(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Find the smallest fence multiplier per quarter that flags at most 10% of listings."""
    return calibration.calibrate_fence_multipliers(
        archive.load_benchmarks(spark, data_dir, config), config
    )


def recalibrate_occupancy_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the low, high and nearly full occupancy thresholds per quarter and lead time."""
    return sketches.estimate_occupancy_thresholds(
        archive.featured(spark, data_dir, DEFAULTS)
    )


def tune_thresholds_on_reviews(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Select the fence multiplier and quality threshold that best match analyst reviews."""
    reviews = tables.price_reviews(spark, data_dir)
    return calibration.score_against_verdicts(
        archive.load_benchmarks(spark, data_dir, config), reviews
    )
