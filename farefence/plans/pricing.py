"""Jobs that run the pricing stages individually or as an end-to-end pipeline."""

import functools
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from farefence.config import DEFAULTS, PricingConfig
from farefence.operators.relational import select_existing
from farefence.plans import archive, publishing
from farefence.plans.run import STAGES, StageError, run_pricing
from farefence.schema import LISTING_COLUMNS
from farefence.sources import tables
from farefence.sources.outputs import OutputFolder
from farefence.sources.workspace import materialize
from farefence.stages import features
from farefence.stages.flags import with_flags

_FLAG_RESULT_COLUMNS = (
    "listing_id",
    "own_price",
    "peer_count",
    "peer_median_price",
    "confidence",
    "iqr",
    "iqr_lower_bound",
    "iqr_upper_bound",
    "stage1_flag",
    "price_deviation_abs",
    "price_deviation_pct",
    "score_diff",
    "quality_adjustment",
    "final_flag",
)


def ingest_listings(
    spark: SparkSession,
    data_dir: str,
    config: PricingConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest raw listings into a typed, deduplicated table and write the ingestion log."""
    raw = tables.raw_listings(spark, data_dir)
    columns = ["listing_id", *LISTING_COLUMNS]
    folder = OutputFolder.for_job(spark, "ingest", output_dir)
    validated = publishing.publish_validated(
        raw, folder, config, restore=LISTING_COLUMNS
    )
    return select_existing(validated, columns)


def derive_features(
    spark: SparkSession,
    data_dir: str,
    config: PricingConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all archived listings with their features and return the feature columns."""
    folder = OutputFolder.for_job(spark, "features", output_dir)
    featured = publishing.publish_featured(
        tables.listing_history(spark, data_dir), folder, config
    )
    return featured.selectExpr("listing_id", *features.FEATURE_COLUMNS)


def schedule_features(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Return each listing's day type, departure minute and booking lead time."""
    return archive.featured(spark, data_dir, config).select(
        "listing_id", "day_type", "departure_mins", "days_to_departure", "dtd_bucket"
    )


def bus_quality_features(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Return each listing's ownership, coach category, occupancy, rating band and review tier."""
    return archive.featured(spark, data_dir, config).select(
        "listing_id",
        "is_own",
        "bus_category",
        "occupancy_pct",
        "rating_band",
        "review_tier",
    )


def fare_and_rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's search result rank, lowest fare and discount."""
    return archive.featured(spark, data_dir, DEFAULTS).select(
        "listing_id",
        "srp_rank_num",
        "srp_total_listings",
        "fare_min_price",
        "discounted_min_price",
        "discount_amount",
    )


def operator_sizes(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Classify operators as large, medium or small by listing count."""
    return features.compute_operator_sizes(
        tables.listing_history(spark, data_dir), config
    )


def build_peer_groups(
    spark: SparkSession,
    data_dir: str,
    config: PricingConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Pair each of our listings with its peers, widening the departure window if too few match."""
    featured = features.with_operator_size(
        archive.featured(spark, data_dir, config), config
    )
    folder = OutputFolder.for_job(spark, "peer-groups", output_dir)
    return publishing.publish_peer_groups(featured, folder, config)


def summarize_peers(
    spark: SparkSession,
    data_dir: str,
    config: PricingConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute peer price quartiles, mean peer score and confidence for each of our listings."""
    featured = archive.featured(spark, data_dir, config)
    folder = OutputFolder.for_job(spark, "peer-summary", output_dir)
    return publishing.publish_peer_summary(featured, folder, config)


def flag_prices(
    spark: SparkSession,
    data_dir: str,
    config: PricingConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Flag our prices outside the fences around the peer median, unless justified by quality."""
    benchmarks = archive.load_benchmarks(spark, data_dir, config)
    folder = OutputFolder.for_job(spark, "flags", output_dir)
    return publishing.publish_flags(benchmarks, folder, config).selectExpr(
        *_FLAG_RESULT_COLUMNS
    )


def score_urgency(
    spark: SparkSession,
    data_dir: str,
    config: PricingConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Score urgency from price flags and occupancy, and publish the ranked final table."""
    flags = materialize(
        with_flags(archive.load_benchmarks(spark, data_dir, config), config)
    )
    folder = OutputFolder.for_job(spark, "final", output_dir)
    return publishing.publish_final_output(flags, folder, config)


def final_output_without_context(
    spark: SparkSession,
    data_dir: str,
    config: PricingConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the final table ignoring unsold seats and lead time, so revenue impact is per seat."""
    final = score_urgency(
        spark, data_dir, replace(config, carry_context=False), output_dir
    )
    return final.select(
        "listing_id",
        "priority_rank",
        "occupancy_pct",
        "price_deviation_abs",
        "final_flag",
        "urgency_label",
        "urgency_score",
        "revenue_impact_est",
    )


def executive_summary(
    spark: SparkSession,
    data_dir: str,
    config: PricingConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate the final table into a single row of metrics for management."""
    folder = OutputFolder.for_job(spark, "summary", output_dir)
    return publishing.publish_executive_summary(
        archive.scored(spark, data_dir, config), folder
    )


def full_pricing_run(
    spark: SparkSession,
    data_dir: str,
    config: PricingConfig | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run all stages from raw listings to the final table, defaulting to the standard config."""
    config = config or tables.load_pricing_config(spark, data_dir, "standard")
    folder = OutputFolder.for_job(spark, "run", output_dir)
    run_pricing(spark, tables.table_path(data_dir, "raw_listings"), folder.path, config)
    return folder.read_table("final_output")


def diagnose_pricing_run(
    spark: SparkSession,
    data_dir: str,
    config: PricingConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run all stages and return the run's diagnostic findings."""
    folder = OutputFolder.for_job(spark, "diagnosed-run", output_dir)
    run_pricing(spark, tables.table_path(data_dir, "raw_listings"), folder.path, config)
    return folder.read_table("run_findings")


def resume_pricing_run(
    spark: SparkSession,
    data_dir: str,
    config: PricingConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Inject a failure in the flags stage, resume, and report which attempt wrote each table."""
    injected_error = InterruptedError("Stopped on purpose")

    def fail_stage(*_: object) -> DataFrame:
        raise injected_error

    folder = OutputFolder.for_job(spark, "recovery", output_dir)
    input_path = tables.table_path(data_dir, "raw_listings")
    patched_stages = [
        s._replace(publish=fail_stage) if s.table == "flags" else s for s in STAGES
    ]
    try:
        run_pricing(spark, input_path, folder.path, config, stages=patched_stages)
    except StageError as error:
        if error.__cause__ is not injected_error:
            raise
    report = run_pricing(spark, input_path, folder.path, config)

    counts = (
        folder.read_table(stage.table).selectExpr(
            f"'{stage.table}' AS table_name",
            "count(*) AS row_count",
            f"{stage.attempt} AS written_in_attempt",
        )
        for stage in report.stages
    )
    return functools.reduce(DataFrame.unionByName, counts)
