"""Stage 1: parse scraped text into typed listings and deduplicate them by listing key."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from farefence.functions import cells
from farefence.operators.ordering import deduplicate_by_key_range
from farefence.operators.relational import deduplicate, select_existing
from farefence.operators.skew import join_lookup
from farefence.schema import (
    LISTING_COLUMNS,
    LISTING_KEY,
    LISTING_TYPES,
    PRICE,
    STORED_KEY,
)
from farefence.sources.workspace import materialize

LINEAGE_COLUMNS = ("listing_id", "drop_id")
REJECTION_REASONS = ("bad_doj", "missing_price", "duplicate")
# The columns that ``defect`` checks to decide whether a row is valid.
DEFECT_COLUMNS = ("doj", PRICE)

_PARSERS = {
    "string": cells.parse_text,
    "boolean": cells.parse_flag,
    "double": cells.parse_number,
    "bigint": cells.parse_count,
}


class MissingColumnsError(ValueError):
    """Raised when the scraped input is missing required columns."""

    def __init__(self, missing: Sequence[str]) -> None:
        super().__init__(f"Required columns are missing: {', '.join(missing)}")
        self.missing = list(missing)


def check_columns(raw: DataFrame) -> list[str]:
    """Raise if any listing column is missing; otherwise return the names of extra columns."""
    missing = [name for name in LISTING_COLUMNS if name not in raw.columns]
    if missing:
        raise MissingColumnsError(missing)
    return [
        name for name in raw.columns if name not in (*LISTING_COLUMNS, *LINEAGE_COLUMNS)
    ]


@functools.cache
def _trim_column(name: str) -> Column:
    return cells.trim(col(name))


@functools.cache
def _parse_column(name: str) -> Column:
    if LISTING_TYPES[name] == "timestamp":
        return cells.parse_timestamp(col(name), day_first=name == "doj")
    return _PARSERS[LISTING_TYPES[name]](col(name))


def coerce_types(raw: DataFrame, columns: Sequence[str] = LISTING_COLUMNS) -> DataFrame:
    """Trim and parse the listing ``columns`` present in ``raw``, leaving the others unchanged."""
    names = [name for name in raw.columns if name in columns]
    trimmed = raw.withColumns({name: _trim_column(name) for name in names})
    return trimmed.withColumns({name: _parse_column(name) for name in names})


def defect() -> Column:
    """Return the reason a typed row cannot be priced, or null if the row is valid."""
    return when(isnull("doj"), "bad_doj").when(isnull(PRICE), "missing_price")


def filter_valid_rows(typed: DataFrame) -> DataFrame:
    """Keep the typed rows that have both a journey date and a price."""
    return typed.dropna(subset=["doj", PRICE])


def validate_listings(
    raw: DataFrame,
    columns: Sequence[str] | None = None,
    scope: Sequence[str] = (),
    *,
    seen: DataFrame | None = None,
    arranged: bool = False,
    size: int | None = None,
    untyped: Sequence[str] = LISTING_COLUMNS,
) -> DataFrame:
    """Coerce types and deduplicate, keeping the first valid row for each listing key.

    ``columns`` lists the columns to keep besides the key and price, so unused ones are not
    shuffled; by default all are kept. ``scope``, e.g. ``["drop_id"]``, adds columns to the
    deduplication key. Keys already present in the typed listings in ``seen`` are excluded. Set
    ``arranged`` for output that will be written: it costs an extra pass over the keys and range
    partitions the rows by ``scope`` and snapshot into tasks of bounded size. Pass the row count of
    ``raw`` as ``size``, if known, to avoid a count in that step. ``untyped`` lists the columns that
    still need ``coerce_types``.
    """
    if columns is not None:
        raw = select_existing(
            raw, ["listing_id", *scope, *LISTING_KEY, PRICE, *columns]
        )
    # Exclude invalid rows through a null sort key, because a filter would parse each date twice.
    sort_key = when(defect().isNull(), col("listing_id"))
    # Coerce types before the shuffle, because numbers and booleans are smaller than their text.
    typed = coerce_types(raw, untyped)
    key = [*scope, *STORED_KEY]
    dedup_fn = (
        functools.partial(deduplicate_by_key_range, size=size)
        if arranged
        else deduplicate
    )
    if seen is None:
        return dedup_fn(typed, key, sort_key)
    # Seen rows also have a null sort key, but inside a struct null sorts first, so they win.
    combined = typed.unionByName(
        seen.selectExpr(*key, "true AS _seen"), allowMissingColumns=True
    )
    sort_key = when(col("_seen") | sort_key.isNotNull(), struct(sort_key))
    return dedup_fn(combined, key, sort_key).filter("_seen IS NULL").drop("_seen")


def find_rejected(raw: DataFrame) -> DataFrame:
    """Return rejected raw rows with their ``reason`` and, for duplicates, ``kept_listing_id``."""
    typed = coerce_types(raw.select("listing_id", *LISTING_KEY, PRICE))
    validation_results = materialize(
        typed.select(
            "listing_id", struct(*LISTING_KEY).alias("key"), defect().alias("defect")
        )
    )
    valid = validation_results.filter("defect IS NULL")
    duplicate_keys = materialize(
        valid.groupBy("key")
        .agg(F.min("listing_id").alias("kept_listing_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = (
        join_lookup(valid, duplicate_keys, ["key"], spread_by=["listing_id"])
        .filter("listing_id <> kept_listing_id")
        .select("listing_id", lit("duplicate").alias("reason"), "kept_listing_id")
    )
    invalid = validation_results.filter("defect IS NOT NULL").selectExpr(
        "listing_id", "defect AS reason"
    )
    return raw.join(
        invalid.unionByName(duplicates, allowMissingColumns=True), "listing_id"
    )
