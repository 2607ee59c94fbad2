"""Spark session configuration required by the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the call site of every column expression quadruples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Incremental jobs rerun the same query plans, so cache and share the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}
_METHOD_SIZE_SETTING = "spark.sql.codegen.hugeMethodLimit"
_MAX_COMPILED_METHOD_BYTES = 8000
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32
_SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
# About half a million listings in Parquet, or a few hundred MB once decoded into rows.
_SPLIT_BYTES = 16 * 1024 * 1024


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("farefence")
    builder = builder.config(map={**_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    configure_session(spark)
    return spark


def configure_session(spark: SparkSession) -> None:
    """Configure a session, including an externally created one, for reading listings.

    Scraped timestamps have no time zone and must never shift, so the session is pinned to UTC.
    Unless the caller set a limit, generated methods are capped at the JVM's JIT compilation limit;
    casting all columns in one larger method is several times slower.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get(_METHOD_SIZE_SETTING, None) is None:
        spark.conf.set(_METHOD_SIZE_SETTING, _MAX_COMPILED_METHOD_BYTES)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers, so partitioned writes can skip the sort.

    A task that hits the writer limit still sorts its remaining rows. An explicit setting is kept.
    """
    return _temporary_conf_default(spark, _OPEN_FILES_SETTING, _MAX_OPEN_FILES)


def small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the input split size so that each split's rows fit in task memory.

    A shuffle into more than 200 partitions buffers each input split. Listings are many times larger
    in memory than on disk, so a default-sized split would spill and be written to disk twice. An
    explicit setting is kept.
    """
    return _temporary_conf_default(spark, _SPLIT_BYTES_SETTING, _SPLIT_BYTES)


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, setting: str, value: int
) -> Iterator[None]:
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
