"""Input table readers. Each table is a file or directory ``<table>.parquet`` in ``data_dir``."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from farefence.config import DEFAULTS, PricingConfig
from farefence.session import configure_session

LEGEND_SCHEMA = "label_name string, label_kind string, meaning string"
# Pricing configs become literals in the query plan, so limit how many are compared at once.
MAX_CONFIGS = 1000


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, table_name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, interpreting timezone-naive timestamps as UTC."""
    configure_session(spark)
    fields = [
        (
            StructField(field.name, TimestampType())
            if field.dataType == TimestampNTZType()
            else field
        )
        for field in spark.read.parquet(path).schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read scraped rows as text, with ``listing_id`` (arrival order) and the file's ``drop_id``."""
    return _read_table(spark, data_dir, "raw_listings")


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed history, with ``listing_id`` and ``loaded_at``. Listing keys may repeat."""
    return _read_table(spark, data_dir, "listing_history")


def csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read manually uploaded files: ``upload_id``, ``file_name`` and the full ``csv_text``."""
    return _read_table(spark, data_dir, "csv_uploads")


def price_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read analyst fare reviews: ``review_id``, ``listing_id``, ``reviewed_at`` and ``verdict``."""
    return _read_table(spark, data_dir, "price_reviews")


def fare_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trial seat lots, each offered at its own ``fare``. A ``lot_id`` may repeat.

    The other columns are ``listing_id``, ``change_pct``, ``seats_offered`` and ``seats_sold``.
    """
    return _read_table(spark, data_dir, "fare_trials")


def drop_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read daily file arrivals: ``drop_id``, ``file_name`` and ``arrived_at``. Rows may repeat."""
    return _read_table(spark, data_dir, "drop_notices")


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the report legend: ``label_name``, ``label_kind`` and ``meaning``."""
    return _read_table(spark, data_dir, "report_labels")


def pricing_configs(spark: SparkSession, data_dir: str) -> dict[str, PricingConfig]:
    """Load the stored pricing configs, keyed by name."""
    rows = _read_table(spark, data_dir, "pricing_configs").take(MAX_CONFIGS + 1)
    if len(rows) > MAX_CONFIGS:
        raise ValueError(f"Expected at most {MAX_CONFIGS} threshold sets in {data_dir}")
    return {row.config_name: _row_to_config(row) for row in rows}


def load_pricing_config(spark: SparkSession, data_dir: str, name: str) -> PricingConfig:
    """Load a pricing config by name, falling back to the defaults if it does not exist."""
    row = (
        _read_table(spark, data_dir, "pricing_configs")
        .filter(col("config_name") == name)
        .first()
    )
    return _row_to_config(row) if row else DEFAULTS


def _row_to_config(row: Row) -> PricingConfig:
    settings = row.asDict(recursive=True)
    del settings["config_name"]
    return PricingConfig.from_mapping(settings)
