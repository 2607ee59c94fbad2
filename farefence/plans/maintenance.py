"""Jobs that update tables incrementally. Rerunning with the same ``output_dir`` resumes a job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farefence.config import DEFAULTS, PricingConfig
from farefence.incremental.deliveries import DeliveredFiles, arrival_order
from farefence.incremental.price_history import PriceHistory
from farefence.incremental.published_flags import PublishedFlags
from farefence.incremental.retained_history import RetainedHistory
from farefence.operators.relational import deduplicate
from farefence.schema import LISTING_COLUMNS, LISTING_KEY, PRICE
from farefence.session import small_splits
from farefence.sources import tables
from farefence.sources.outputs import OutputFolder
from farefence.sources.workspace import materialize
from farefence.stages.ingest import check_columns, validate_listings


def refresh_touched_snapshots(
    spark: SparkSession,
    data_dir: str,
    config: PricingConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Process daily files one at a time, recomputing flags only for the affected snapshots."""
    published = PublishedFlags(
        OutputFolder.for_job(spark, "refresh", output_dir), config
    )
    published.apply(tables.raw_listings(spark, data_dir))
    return published.flags.read()


def replace_resent_drops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each file's first delivery, then replace it with any corrected redelivery."""
    raw = tables.raw_listings(spark, data_dir)
    notices = tables.drop_notices(spark, data_dir)
    files = DeliveredFiles(OutputFolder.for_job(spark, "deliveries", output_dir))
    files.apply(raw, deduplicate(notices, ["file_name"], arrival_order()))
    files.apply(raw, notices)
    return files.read().selectExpr(
        "listing_id",
        "drop_id",
        "file_name",
        "deliveries",
        *LISTING_KEY,
        PRICE,
        "available_seats"
    )


def upsert_listing_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly ingested listings into the retained history."""
    raw = tables.raw_listings(spark, data_dir)
    check_columns(raw)
    history = RetainedHistory(OutputFolder.for_job(spark, "history", output_dir))
    history.start_from(tables.listing_history(spark, data_dir))
    with small_splits(spark):
        validated = materialize(validate_listings(raw, LISTING_COLUMNS, arranged=True))
    history.merge(validated)
    return history.table.read()


def price_validity_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill price validity intervals from earlier loads, then merge in the latest load."""
    archive = tables.listing_history(spark, data_dir)
    prices = PriceHistory(OutputFolder.for_job(spark, "price-history", output_dir))
    is_latest = col("loaded_at") == archive.select(F.max("loaded_at")).scalar()
    prices.merge(archive.filter(~is_latest))
    prices.merge(archive.filter(is_latest))
    return prices.intervals.read()
