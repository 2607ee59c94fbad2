"""Reconcile row counts for each input file and classify its processing outcome."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    current_timestamp,
    inline,
    lit,
    size,
    struct,
    when,
)

from farefence.analyses import diagnostics, ingestion
from farefence.config import PricingConfig
from farefence.schema import LISTING_COLUMNS
from farefence.stages.features import with_row_features
from farefence.stages.ingest import coerce_types, defect

# Maps each row count column to its ingestion check.
_INGESTION_CHECKS = {
    "raw_rows": "loaded",
    "bad_doj_rows": "bad_doj",
    "missing_price_rows": "missing_price",
    "duplicate_rows": "duplicate",
    "kept_rows": "kept",
    "own_rows": "own",
}
_COUNT_DESCRIPTIONS = {
    **{name: ingestion.CHECKS[check] for name, check in _INGESTION_CHECKS.items()},
    **{
        name: diagnostics.CHECK_DESCRIPTIONS[name]
        for name in diagnostics.FAULT_CONDITIONS
    },
    "judged_rows": "own listings had peers to be judged by",
}
_WARNING_COUNTS = (
    "bad_doj_rows",
    "missing_price_rows",
    "duplicate_rows",
    *diagnostics.FAULT_CONDITIONS,
)

# Checked in order: the first zero count determines the file's outcome.
_OUTCOMES = {
    "raw_rows": "empty",
    "kept_rows": "all_rejected",
    "own_rows": "no_own_listings",
    "judged_rows": "no_peers",
}

FIELDS = {"outcome": "string", **dict.fromkeys(_COUNT_DESCRIPTIONS, "bigint")}


def count_rows(
    raw: DataFrame,
    validated: DataFrame,
    scored: DataFrame,
    config: PricingConfig,
    untyped_columns: Sequence[str] = LISTING_COLUMNS,
) -> DataFrame:
    """Return raw, validated and scored row counts for each non-empty ``drop_id``.

    Duplicates are counted as defect-free rows minus validated rows, to avoid another shuffle on
    the listing key. ``untyped_columns`` lists the ``raw`` columns that still need ``coerce_types``.
    """
    defects = coerce_types(raw, untyped_columns).select(
        "drop_id", defect().alias("defect")
    )
    raw_counts = defects.selectExpr(
        "drop_id",
        "1 AS raw_rows",
        "int(defect <=> 'bad_doj') AS bad_doj_rows",
        "int(defect <=> 'missing_price') AS missing_price_rows",
        "int(defect IS NULL) AS duplicate_rows",
    )
    validated_counts = with_row_features(validated, config).selectExpr(
        "drop_id",
        "-1 AS duplicate_rows",
        "1 AS kept_rows",
        "int(is_own) AS own_rows",
        *(
            f"int({condition}) AS {name}"
            for name, condition in diagnostics.FAULT_CONDITIONS.items()
        ),
    )
    scored_counts = scored.selectExpr(
        "drop_id", "int(final_flag <> 'NO_DATA') AS judged_rows"
    )
    return (
        raw_counts.unionByName(validated_counts, allowMissingColumns=True)
        .unionByName(scored_counts, allowMissingColumns=True)
        .groupBy("drop_id")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_DESCRIPTIONS))
    )


def with_outcome(files: DataFrame) -> DataFrame:
    """Add ``outcome`` and fill missing counts with 0. Requires a ``missing_columns`` column."""
    defaults = {
        name: lit(0).cast("bigint")
        for name in _COUNT_DESCRIPTIONS
        if name not in files.columns
    }
    outcome = when(size("missing_columns") > 0, "refused")
    for name, label in _OUTCOMES.items():
        outcome = outcome.when(col(name) == 0, label)
    return (
        files.withColumns(defaults)
        .fillna(0)
        .withColumn("outcome", outcome.otherwise("completed"))
    )


def build_log_entries(file_stats: DataFrame) -> DataFrame:
    """Build each file's ingestion log with ``drop_id``, ``time``, ``level`` and ``message``."""

    def build_entry(is_warning: Column, *parts: Column | str) -> Column:
        level = when(is_warning, "WARN").otherwise("INFO")
        return struct(level.alias("level"), concat_ws(" ", *parts).alias("message"))

    count_entries = [
        build_entry(
            (col(name) > 0) & lit(name in _WARNING_COUNTS), name, lit(description)
        )
        for name, description in _COUNT_DESCRIPTIONS.items()
    ]
    outcome = build_entry(col("outcome") != "completed", lit("Outcome:"), "outcome")
    missing_columns = array_join("missing_columns", ", ")
    rejection = build_entry(lit(True), lit("Refused for lack of"), missing_columns)
    entries = when(col("outcome") == "refused", array(rejection))
    time = current_timestamp().alias("time")
    return file_stats.select(
        "drop_id", time, inline(entries.otherwise(array(*count_entries, outcome)))
    )
