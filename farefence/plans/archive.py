"""Load the listing archive at the pipeline stages that most jobs use as input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farefence.config import PricingConfig
from farefence.sources import tables
from farefence.stages.features import with_operator_size, with_row_features
from farefence.stages.markets import Markets
from farefence.stages.peers import benchmark_listings
from farefence.stages.urgency import score_markets


def featured(spark: SparkSession, data_dir: str, config: PricingConfig) -> DataFrame:
    """Load all archived listings with their row-level features."""
    return with_row_features(tables.listing_history(spark, data_dir), config)


def markets(spark: SparkSession, data_dir: str, config: PricingConfig) -> Markets:
    """Load the archived listings grouped by market."""
    return Markets.of(featured(spark, data_dir, config), config)


def load_markets_with_operator_sizes(
    spark: SparkSession, data_dir: str, config: PricingConfig
) -> Markets:
    """Load the archived listings by market, with the operator sizes used in the peer pair table."""
    return Markets.of(
        with_operator_size(featured(spark, data_dir, config), config), config
    )


def load_benchmarks(
    spark: SparkSession, data_dir: str, config: PricingConfig
) -> DataFrame:
    """Load our archived listings with their peer benchmarks."""
    return benchmark_listings(markets(spark, data_dir, config))


def scored(
    spark: SparkSession, data_dir: str, config: PricingConfig, carry: Sequence[str] = ()
) -> DataFrame:
    """Load our archived listings with their price flags and urgency scores."""
    return score_markets(markets(spark, data_dir, config), carry)
