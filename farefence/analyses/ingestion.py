"""Data quality audits of scraped input: constant columns, nulls, duplicates and row counts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    count_if,
    current_timestamp,
    isnotnull,
    least,
    lit,
    min_by,
    struct,
    when,
)

from farefence.config import DEFAULTS, PricingConfig
from farefence.functions import cells
from farefence.functions.labels import translate
from farefence.operators.ordering import get_top_n
from farefence.operators.profiling import (
    hash_or_null,
    find_constant_candidates,
    compute_hash_ranges,
)
from farefence.schema import FLAG_COLUMNS, LISTING_KEY, PRICE, SNAPSHOT
from farefence.stages.ingest import (
    LINEAGE_COLUMNS,
    REJECTION_REASONS,
    coerce_types,
    defect,
    filter_valid_rows,
)

DISTINCT_COUNTS = {
    "operators": "operator_name",
    "routes": "route_number",
    "journey_dates": "doj",
    "snapshots": SNAPSHOT,
}

# What each ingestion check counts.
CHECKS = {
    "loaded": "rows read",
    "bad_doj": "rows dropped for an unreadable journey date",
    "missing_price": "rows dropped for a missing price",
    "duplicate": "rows dropped as repeats of an earlier row",
    "kept": "rows kept",
    "own": "kept rows are our own listings",
}


def with_journey_date(raw: DataFrame) -> DataFrame:
    """Coerce types and keep rows with a valid journey date, which are the rows the audits cover."""
    return coerce_types(raw).filter("doj IS NOT NULL")


def raw_with_journey_date(raw: DataFrame) -> DataFrame:
    """Return rows with a valid journey date, preserving their raw string values."""
    typed = coerce_types(raw.select(struct("*").alias("raw"), "doj"))
    return typed.filter("doj IS NOT NULL").select("raw.*")


def _normalize_for_comparison(raw: DataFrame) -> DataFrame:
    """Coerce only dates and flags for constant column checks, dropping null journey dates."""
    return coerce_types(raw, ["doj", SNAPSHOT, *FLAG_COLUMNS]).filter("doj IS NOT NULL")


def find_constant_columns(raw: DataFrame) -> DataFrame:
    """Find columns with at most one distinct value, both overall and per ``drop_id``."""
    data_columns = [name for name in raw.columns if name not in LINEAGE_COLUMNS]
    per_drop = compute_hash_ranges(
        _normalize_for_comparison(raw), data_columns, by=["drop_id"]
    )
    grouping_sets = [["column_name"], ["column_name", "drop_id"]]
    ranges = per_drop.groupingSets(grouping_sets, "column_name", "drop_id").agg(
        F.expr("if(grouping(drop_id) = 1, 'all', 'drop') AS scope"),
        F.expr("min(lowest) <=> max(highest) AS constant"),
        F.expr("if(count(lowest) = 0, 0, 1) AS distinct_values"),
        F.sum("null_rows").alias("null_rows"),
    )
    output_columns = ("scope", "drop_id", "column_name", "distinct_values", "null_rows")
    return ranges.filter("constant").select(*output_columns)


class RawProfile(NamedTuple):
    """Raw input profile: constant columns, the subset that is partly null, and row counts."""

    constant: list[str]
    partly_null: list[str]
    rows: dict[str, int]


def profile_raw(raw: DataFrame, exclude: Sequence[str] = ()) -> RawProfile:
    """Find constant columns not in ``exclude`` and count invalid rows in a single pass."""
    data_columns = [
        name for name in raw.columns if name not in (*LINEAGE_COLUMNS, *exclude)
    ]
    candidates = find_constant_candidates(_normalize_for_comparison(raw), data_columns)
    has_doj = isnotnull("doj")
    hashes = [when(has_doj, hash_or_null(name)) for name in candidates]
    loaded, bad_doj, missing_price, *stats = (
        coerce_types(raw, ["doj", SNAPSHOT, *FLAG_COLUMNS])
        .agg(
            F.count("*"),
            count_if(~has_doj),
            count_if(has_doj & cells.parse_number(cells.trim(col(PRICE))).isNull()),
            *(struct(F.min(h).eqNullSafe(F.max(h)), F.count(h)) for h in hashes),
        )
        .first()
    )
    non_null_counts = {
        name: n
        for name, (is_constant, n) in zip(candidates, stats, strict=True)
        if is_constant
    }
    return RawProfile(
        list(non_null_counts),
        [
            name
            for name, count in non_null_counts.items()
            if 0 < count < loaded - bad_doj
        ],
        {"loaded": loaded, "bad_doj": bad_doj, "missing_price": missing_price},
    )


def find_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Find duplicate listing keys among valid rows and report any price conflicts."""
    by_key = filter_valid_rows(coerce_types(raw)).groupBy(*LISTING_KEY)
    return by_key.agg(
        (F.count("*") - 1).alias("surplus_rows"),
        count_distinct("drop_id").alias("drops"),
        F.min("listing_id").alias("kept_listing_id"),
        min_by(PRICE, "listing_id").alias("kept_price"),
        F.min(PRICE).alias("min_price"),
        F.max(PRICE).alias("max_price"),
        (F.min(PRICE) != F.max(PRICE)).alias("prices_conflict"),
    ).filter("surplus_rows > 0")


def compute_key_outcomes(
    raw: DataFrame, config: PricingConfig, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows for each of the ``CHECKS``, grouped by ``group_by`` and the listing key."""
    by_key = (
        coerce_types(raw)
        .withColumn("defect", defect())
        .groupBy(*group_by, *LISTING_KEY)
    )
    valid_count = F.expr("count_if(defect IS NULL)")
    kept_count = least(valid_count, lit(1))
    return by_key.agg(
        F.count("*").alias("loaded"),
        F.expr("count_if(defect = 'bad_doj') AS bad_doj"),
        F.expr("count_if(defect = 'missing_price') AS missing_price"),
        (valid_count - kept_count).alias("duplicate"),
        kept_count.alias("kept"),
        when(col("operator_name") == config.our_operator, kept_count)
        .otherwise(0)
        .alias("own"),
    )


def reconcile_row_counts(raw: DataFrame, config: PricingConfig = DEFAULTS) -> DataFrame:
    """Return one row of raw, rejected and kept totals, plus distinct counts over the kept rows."""
    totals = {
        "raw_rows": "loaded",
        "bad_doj_rows": "bad_doj",
        "missing_price_rows": "missing_price",
        "duplicate_rows": "duplicate",
        "kept_rows": "kept",
        "own_rows": "own",
        "competitor_rows": "kept - own",
    }
    return compute_key_outcomes(raw, config).selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in totals.items()),
        *(
            f"count(DISTINCT if(kept = 1, {column}, NULL)) AS {name}"
            for name, column in DISTINCT_COUNTS.items()
        ),
    )


def check_drops(raw: DataFrame, config: PricingConfig = DEFAULTS) -> DataFrame:
    """Run every ingestion check independently for each ``drop_id``."""
    per_drop = compute_key_outcomes(raw, config, ["drop_id"]).groupBy("drop_id")
    counts = per_drop.agg(*(F.sum(name).alias(name) for name in CHECKS))
    check = col("check_name")
    count = col("row_count")
    is_warning = (check.isin(*REJECTION_REASONS) & (count > 0)) | (
        (check == "own") & (count == 0)
    )
    return counts.unpivot(
        "drop_id", list(CHECKS), "check_name", "row_count"
    ).withColumns(
        {
            "level": when(is_warning, "WARN").otherwise("INFO"),
            "message": concat_ws(" ", count, translate(check, CHECKS)),
            "logged_at": current_timestamp(),
        }
    )


def get_top_operators(
    validated: DataFrame, config: PricingConfig = DEFAULTS, limit: int = 5
) -> DataFrame:
    """Return the operators with the most listings, to help verify ``config.our_operator``."""
    counts = validated.groupBy("operator_name").agg(F.count("*").alias("listing_count"))
    ranked = get_top_n(
        counts, [-col("listing_count"), "operator_name"], limit, "operator_rank"
    )
    is_own = (col("operator_name") == config.our_operator).alias("is_own")
    return ranked.select("operator_name", "operator_rank", "listing_count", is_own)
