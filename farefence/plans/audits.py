"""Jobs that audit raw and archived listings for data quality issues that distort benchmarks."""

from pyspark.sql import DataFrame, SparkSession

from farefence.analyses import data_quality, ingestion, matching
from farefence.config import DEFAULTS, PricingConfig
from farefence.operators import profiling
from farefence.operators.skew import spread
from farefence.plans import archive
from farefence.schema import (
    FLAG_COLUMNS,
    LISTING_COLUMNS,
    LISTING_KEY,
    NULLABLE_COLUMNS,
    PRICE,
    SNAPSHOT,
)
from farefence.sources import tables
from farefence.sources.outputs import OutputFolder
from farefence.sources.workspace import materialize
from farefence.stages import features, ingest, peers


def parse_listing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the day-first journey dates and month-first extraction dates of all raw rows."""
    raw = tables.raw_listings(spark, data_dir)
    return ingest.coerce_types(raw.select("listing_id", "doj", SNAPSHOT))


def coerce_listing_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw columns to their target types without dropping any rows."""
    raw = tables.raw_listings(spark, data_dir)
    return ingest.coerce_types(
        spread(raw.selectExpr(*ingest.LINEAGE_COLUMNS, *LISTING_COLUMNS))
    )


def rejected_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every raw row that ingestion drops, with its rejection reason."""
    folder = OutputFolder.for_job(spark, "quarantine", output_dir)
    rejected = ingest.find_rejected(tables.raw_listings(spark, data_dir))
    return folder.write_table("rejected_listings", rejected).selectExpr(
        "listing_id",
        "drop_id",
        "reason",
        "kept_listing_id",
        "doj AS raw_doj",
        f"{PRICE} AS raw_price",
    )


def boolean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the true and false values of the equipment flags."""
    typed = ingestion.with_journey_date(tables.raw_listings(spark, data_dir))
    return profiling.count_flags(typed, FLAG_COLUMNS)


def constant_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report constant columns and write the input without those constant across all rows."""
    raw = tables.raw_listings(spark, data_dir)
    report = materialize(ingestion.find_constant_columns(raw))
    names = [row.column_name for row in report.filter("scope = 'all'").collect()]
    folder = OutputFolder.for_job(spark, "constant-columns", output_dir)
    folder.write_table(
        "informative_listings", ingestion.raw_with_journey_date(raw).drop(*names)
    )
    return report


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns that contain nulls after type coercion, and warn on high null rates."""
    typed = ingestion.with_journey_date(tables.raw_listings(spark, data_dir))
    return profiling.audit_nulls(typed, NULLABLE_COLUMNS)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate listing keys and whether their prices conflict."""
    return ingestion.find_duplicate_keys(tables.raw_listings(spark, data_dir))


def ingest_summary(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Reconcile ingestion row counts and summarize the validated listings."""
    return ingestion.reconcile_row_counts(tables.raw_listings(spark, data_dir), config)


def top_operators(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """List the five operators with the most validated listings."""
    valid = ingest.filter_valid_rows(
        ingest.coerce_types(tables.raw_listings(spark, data_dir))
    )
    return ingestion.get_top_operators(valid.select(*LISTING_KEY).distinct(), config)


def ingestion_log(
    spark: SparkSession,
    data_dir: str,
    config: PricingConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Log the outcome of each ingestion check for each daily file."""
    checks = ingestion.check_drops(tables.raw_listings(spark, data_dir), config)
    return OutputFolder.for_job(spark, "ingestion-log", output_dir).publish(
        "drop_checks", checks
    )


def departure_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five most frequent departure times that fail to parse."""
    return data_quality.find_unparsed_departures(
        archive.featured(spark, data_dir, DEFAULTS)
    )


def feature_null_profile(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Report the data type and null count of every feature column."""
    featured = features.with_features(tables.listing_history(spark, data_dir), config)
    return profiling.count_nulls(featured, features.FEATURE_COLUMNS)


def peer_table_null_audit(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """List the peer pair columns that contain nulls, which appear as blanks in the report."""
    counts = matching.count_pair_nulls(
        archive.load_markets_with_operator_sizes(spark, data_dir, config)
    )
    return profiling.rank_null_counts(counts, len(peers.PAIR_COLUMNS))


def snapshot_coverage(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Summarize each snapshot's coverage of our listings and competitor listings."""
    return data_quality.summarize_snapshot_coverage(
        archive.featured(spark, data_dir, config)
    )


def describe_lead_time_and_peers(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Compute exact summary statistics for days to departure and peer group size."""
    return data_quality.describe_inputs(archive.markets(spark, data_dir, config))


def value_distributions(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Compute value counts for every category, flag and label that the stages assign."""
    return data_quality.count_classes(archive.markets(spark, data_dir, config))


def implausible_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived listings with inconsistent field values."""
    return data_quality.find_implausible(archive.featured(spark, data_dir, DEFAULTS))
