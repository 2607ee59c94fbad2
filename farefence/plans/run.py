"""Run the pricing pipeline's stages in order, each reading its upstream stage's stored output."""

import functools
import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from farefence.config import DEFAULTS, PricingConfig
from farefence.plans import publishing
from farefence.sources.files import fingerprint_files, read_scrape, with_listing_ids
from farefence.sources.filesystem import FileSystem, VersionedJsonStore
from farefence.sources.literals import create_literal_df
from farefence.sources.outputs import OutputFolder
from farefence.stages.ingest import check_columns

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A pipeline stage: its output table, input table and the settings that affect its result."""

    table: str
    reads: str | None
    publish: Callable[[DataFrame, OutputFolder, PricingConfig], DataFrame]
    settings: tuple[str, ...] = ()


_FEATURE_SETTINGS = (
    "our_operator",
    "weekend_days",
    "review_tier1_min",
    "review_tier2_min",
    "operator_size_large_pct",
    "operator_size_small_pct",
)
_PEER_SETTINGS = (
    "price_column",
    "departure_window_mins",
    "departure_window_relaxed_mins",
    "min_peer_group",
    "high_confidence_peers",
)
_FLAG_SETTINGS = ("iqr_multiplier", "fence_anchor", "quality_score_threshold")
_URGENCY_SETTINGS = (
    "occupancy_low",
    "occupancy_high",
    "occupancy_consider_raise",
    "early_booking_days",
)

STAGES = (
    Stage(
        "validated",
        None,
        publishing.publish_validated,
        ("our_operator", "price_column"),
    ),
    Stage("featured", "validated", publishing.publish_featured, _FEATURE_SETTINGS),
    Stage(
        "peer_groups",
        "featured",
        publishing.publish_peer_groups,
        (*_PEER_SETTINGS, "require_candidates"),
    ),
    Stage(
        "peer_summary",
        "featured",
        publishing.publish_peer_summary,
        (*_PEER_SETTINGS, "carry_context"),
    ),
    Stage("flags", "peer_summary", publishing.publish_flags, _FLAG_SETTINGS),
    Stage("final_output", "flags", publishing.publish_final_output, _URGENCY_SETTINGS),
    Stage(
        "executive_summary",
        "final_output",
        lambda final_df, folder, _: publishing.publish_executive_summary(
            final_df, folder
        ),
    ),
)


class StageOutcome(NamedTuple):
    """A stage's status (``written``, ``reused`` or ``failed``) and the attempt that ran it."""

    table: str
    status: str
    attempt: int
    seconds: float


@dataclass(frozen=True)
class RunReport:
    """A run's output folder and per-stage outcomes."""

    folder: OutputFolder
    stages: list[StageOutcome]

    def write(self) -> None:
        """Write the stage outcomes to ``run_report.csv`` in the output folder."""
        schema = "stage string, status string, attempt int, seconds double"
        outcomes_df = create_literal_df(self.folder.spark, self.stages, schema)
        self.folder.write_csv("run_report", outcomes_df.coalesce(1))


class StageError(RuntimeError):
    """Raised when a stage fails. ``report`` lists the stages up to and including the failure."""

    def __init__(self, report: RunReport) -> None:
        super().__init__(f"The run stopped at the stage {report.stages[-1].table}")
        self.report = report


class _RunManifest:
    """Tracks the completion state and input fingerprint of each table in an output folder."""

    def __init__(self, folder: OutputFolder) -> None:
        self._folder = folder
        self._journal = VersionedJsonStore(folder.spark, folder.path_of("run_journal"))
        self.attempt = self._journal.content.get("attempt", 0) + 1
        self.tables = self._journal.content.get("tables", {})

    def is_complete(self, table: str, fingerprint: str) -> bool:
        path = self._folder.path_of(f"{table}.parquet")
        is_up_to_date = self.tables.get(table, {}).get("made_from") == fingerprint
        return is_up_to_date and FileSystem(self._folder.spark, path).exists(path)

    def version_of(self, table: str) -> str:
        """Return a table's version, or a fingerprint of its files if it is not in the manifest."""
        if table not in self.tables:
            return fingerprint_files(
                self._folder.spark, self._folder.path_of(f"{table}.parquet")
            )
        if "version" not in self.tables[table]:
            raise RuntimeError(f"The table {table} was begun and never completed")
        return self.tables[table]["version"]

    def begin(self, table: str) -> None:
        """Mark a table incomplete before writing it, so that a partial write is never reused."""
        self.tables[table] = {"attempt": self.attempt}
        self._save()

    def complete(self, table: str, fingerprint: str) -> None:
        entry = {
            "made_from": fingerprint,
            "attempt": self.attempt,
            "version": uuid.uuid4().hex,
        }
        self.tables[table] = entry
        self._save()

    def _save(self) -> None:
        self._journal.save({"attempt": self.attempt, "tables": self.tables})


def run_pricing(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    config: PricingConfig = DEFAULTS,
    *,
    file_format: str | None = None,
    multi_line: bool = True,
    stages: Sequence[Stage] = STAGES,
) -> RunReport:
    """Run the pipeline on scraped listings, stopping at the first failed stage.

    Rerunning with the same folder resumes the pipeline: a table is reused if it is complete and its
    input and settings are unchanged, and is overwritten otherwise. A run that includes the final
    table also writes findings about its data to ``run_findings`` and the log.
    """
    raw_df = read_scrape(spark, input_path, file_format, multi_line)
    check_columns(raw_df)
    raw_version = fingerprint_files(spark, input_path)
    report = _run_stages(
        OutputFolder(spark, output_dir), config, stages, raw_df, raw_version
    )
    if any(stage.table == "final_output" for stage in stages):
        publishing.publish_findings(report.folder, config)
    return report


def run_stage(
    spark: SparkSession, output_dir: str, table: str, config: PricingConfig = DEFAULTS
) -> RunReport:
    """Run a single post-ingestion stage from its stored input table."""
    stages = [stage for stage in STAGES if stage.table == table and stage.reads]
    if not stages:
        raise ValueError(f"No stage makes {table!r} from a stored table")
    return _run_stages(OutputFolder(spark, output_dir), config, stages)


def _run_stages(
    folder: OutputFolder,
    config: PricingConfig,
    stages: Sequence[Stage],
    raw_df: DataFrame | None = None,
    raw_version: str | None = None,
) -> RunReport:
    manifest = _RunManifest(folder)
    report = RunReport(folder, [])
    read_table = functools.cache(folder.read_table)

    def record_outcome(table: str, status: str, start_time: float) -> None:
        attempt = manifest.tables[table]["attempt"]
        report.stages.append(
            StageOutcome(table, status, attempt, time.monotonic() - start_time)
        )
        log.info("%s: %s in attempt %d, %.1f s", *report.stages[-1])

    for stage in stages:
        start_time = time.monotonic()
        settings = {name: getattr(config, name) for name in stage.settings}
        fingerprint = repr(
            (manifest.version_of(stage.reads) if stage.reads else raw_version, settings)
        )
        if manifest.is_complete(stage.table, fingerprint):
            record_outcome(stage.table, "reused", start_time)
            continue
        manifest.begin(stage.table)
        try:
            input_df = (
                read_table(stage.reads) if stage.reads else with_listing_ids(raw_df)
            )
            stage.publish(input_df, folder, config)
        except Exception as error:
            record_outcome(stage.table, "failed", start_time)
            report.write()
            raise StageError(report) from error
        manifest.complete(stage.table, fingerprint)
        record_outcome(stage.table, "written", start_time)
    report.write()
    return report
