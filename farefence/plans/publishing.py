"""Pipeline steps that each run a pricing stage, write its output table and return it."""

import functools
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, isnull, lit

from farefence.analyses import diagnostics, ingestion
from farefence.config import PricingConfig
from farefence.operators.profiling import NULL_WARNING_PERCENT
from farefence.schema import FLAG_COLUMNS, NULLABLE_COLUMNS, STAGE_INPUTS
from farefence.session import small_splits
from farefence.sources.literals import create_literal_df
from farefence.sources.outputs import OutputFolder
from farefence.sources.workspace import materialize
from farefence.stages import ingest, peers, urgency
from farefence.stages.features import with_features
from farefence.stages.flags import with_flags
from farefence.stages.markets import Markets

log = logging.getLogger(__name__)


class IngestionLog:
    """Collects ingestion messages for the log table and forwards them to the Python logger."""

    def __init__(self) -> None:
        self._entries: list[tuple[datetime, str, str]] = []

    def add(self, message: str, warn: bool = False) -> None:
        """Record a log entry."""
        self._entries.append((datetime.now(UTC), "WARN" if warn else "INFO", message))
        log.log(logging.WARNING if warn else logging.INFO, message)

    def write(self, folder: OutputFolder) -> None:
        """Write the log entries as CSV."""
        schema = "time timestamp, level string, message string"
        entries = create_literal_df(folder.spark, self._entries, schema)
        folder.write_csv("ingestion_log", entries.coalesce(1))


def publish_validated(
    raw: DataFrame,
    folder: OutputFolder,
    config: PricingConfig,
    restore: Sequence[str] = (),
) -> DataFrame:
    """Write the validated listings and the ingestion log. Missing columns fail before any write.

    Extra columns are passed through. Constant columns are dropped unless a later stage reads them.
    Columns in ``restore`` are still included in the returned DataFrame.
    """
    extra_columns = ingest.check_columns(raw)
    audit_log = IngestionLog()
    audit_log.add("All required columns are present")
    if extra_columns:
        audit_log.add(
            f"Extra columns are carried along: {', '.join(extra_columns)}", warn=True
        )
    constant, partly_null, counts = ingestion.profile_raw(
        raw, [*STAGE_INPUTS, config.price_column]
    )
    if constant:
        audit_log.add(
            f"Constant columns are left out: {', '.join(constant)}", warn=True
        )

    # Restore uniform columns as literals; partly null ones must be retained through validation.
    retained = [name for name in restore if name in partly_null]
    uniform = [name for name in restore if name in constant and name not in retained]
    validated = ingest.validate_listings(
        raw.drop(*(set(constant) - set(retained))), arranged=True
    )
    if retained:
        with small_splits(raw.sparkSession):
            validated = materialize(validated)
    stored = folder.write_table("validated", validated.drop(*retained))
    _log_validated_rows(stored, counts, config, audit_log)
    audit_log.write(folder)
    return (validated if retained else stored).withColumns(
        _build_constant_literals(raw, uniform)
    )


def _build_constant_literals(
    raw: DataFrame, columns: Sequence[str]
) -> dict[str, Column]:
    typed = ingestion.with_journey_date(raw.select("doj", *columns)).drop("doj")
    row = typed.first() if columns else None
    return {name: lit(row and row[name]).cast(dtype) for name, dtype in typed.dtypes}


def _log_validated_rows(
    validated: DataFrame,
    raw_counts: dict[str, int],
    config: PricingConfig,
    audit_log: IngestionLog,
) -> None:
    flag_columns = [name for name in validated.columns if name in FLAG_COLUMNS]
    nullable_columns = [name for name in validated.columns if name in NULLABLE_COLUMNS]
    stats = validated.agg(
        F.count("*").alias("kept"),
        count_if(col("operator_name") == config.our_operator).alias("own"),
        *(
            count_distinct(c).alias(name)
            for name, c in ingestion.DISTINCT_COUNTS.items()
        ),
        *(count_if(name).alias(name) for name in flag_columns),
        *(count_if(isnull(name)).alias(name) for name in nullable_columns),
    ).first()
    valid_count = (
        raw_counts["loaded"] - raw_counts["bad_doj"] - raw_counts["missing_price"]
    )
    counts = {**raw_counts, **stats.asDict(), "duplicate": valid_count - stats.kept}
    for check, description in ingestion.CHECKS.items():
        count = counts[check]
        audit_log.add(
            f"{count} {description}",
            warn=check in ingest.REJECTION_REASONS and count > 0,
        )
    audit_log.add(
        ", ".join(f"{counts[name]} {name}" for name in ingestion.DISTINCT_COUNTS)
    )
    if not stats.own:
        names = [
            row.operator_name
            for row in ingestion.get_top_operators(validated).collect()
        ]
        message = f"No listing of {config.our_operator!r} remains; most are of {names}"
        audit_log.add(message, warn=True)
    for name in flag_columns:
        true_count = stats[name]
        false_count = stats.kept - stats[name]
        audit_log.add(
            f"{name} is true in {true_count} kept rows and false in {false_count}"
        )
    for name in sorted(
        filter(counts.get, nullable_columns), key=counts.get, reverse=True
    ):
        null_percent = 100 * stats[name] / stats.kept
        message = f"{name} is null in {stats[name]} kept rows ({null_percent:.1f}%)"
        audit_log.add(message, warn=null_percent > NULL_WARNING_PERCENT)


def publish_featured(
    validated: DataFrame, folder: OutputFolder, config: PricingConfig
) -> DataFrame:
    """Write the listings with all their features."""
    return folder.write_table("featured", with_features(validated, config))


@functools.lru_cache(maxsize=1)
def _get_markets(featured: DataFrame, config: PricingConfig) -> Markets:
    """Return cached markets. Both peer stages pass the same DataFrame, so sizing runs only once."""
    return Markets.of(featured, config)


def publish_peer_groups(
    featured: DataFrame, folder: OutputFolder, config: PricingConfig
) -> DataFrame:
    """Write our listing-peer pairs and validate that group size and confidence are not null."""
    markets = _get_markets(featured, config)
    if config.require_candidates:
        peers.require_candidates(markets)
    pairs = folder.publish(
        "peer_groups", peers.pair_with_peers(markets), gzip_if_long=True
    )
    if not pairs.filter("peer_group_size IS NULL OR confidence IS NULL").isEmpty():
        raise RuntimeError("Some stored peer pairs lack their group size or confidence")
    return pairs


def publish_peer_summary(
    featured: DataFrame, folder: OutputFolder, config: PricingConfig
) -> DataFrame:
    """Write the peer benchmark for each of our listings."""
    summary = peers.benchmark_listings(_get_markets(featured, config))
    return folder.publish("peer_summary", summary, gzip_if_long=True)


def publish_flags(
    summary: DataFrame, folder: OutputFolder, config: PricingConfig
) -> DataFrame:
    """Write the benchmarks with their outlier fences and price flags."""
    return folder.publish("flags", with_flags(summary, config), gzip_if_long=True)


def publish_final_output(
    flags: DataFrame, folder: OutputFolder, config: PricingConfig
) -> DataFrame:
    """Write the final table sorted by priority rank."""
    final = urgency.rank_by_priority(urgency.with_urgency(flags, config))
    return folder.publish_in_order("final_output", final, gzip_if_long=True)


def publish_executive_summary(scored: DataFrame, folder: OutputFolder) -> DataFrame:
    """Write the one-row summary."""
    return folder.publish("executive_summary", scored.agg(*urgency.summary_metrics()))


def publish_findings(folder: OutputFolder, config: PricingConfig) -> DataFrame:
    """Write the diagnostic findings for the run in ``folder`` and log any warnings."""
    featured = folder.read_table("featured")
    final = folder.read_table("final_output")
    findings = diagnostics.diagnose(featured, final, config)
    for *_, level, message in findings:
        if level == "WARN":
            log.warning(message)
    findings_df = create_literal_df(folder.spark, findings, diagnostics.SCHEMA)
    return folder.publish("run_findings", findings_df.coalesce(1))
