"""Retained listing history: one row per listing key, upserted by later ingestions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import first, lit

from farefence.operators.ordering import deduplicate_by_key_range, reduce_by_key_range
from farefence.schema import (
    LISTING_COLUMNS,
    LISTING_KEY,
    SNAPSHOT,
    STORED_KEY,
    listing_ddl,
)
from farefence.sources.outputs import OutputFolder
from farefence.sources.partitioned import partition_by_day

_VALUE_COLUMNS = [name for name in LISTING_COLUMNS if name not in LISTING_KEY]
_MERGE_ACTION = """
    CASE WHEN old IS NULL THEN 'inserted'
         WHEN new IS NULL THEN 'retained'
         WHEN old = new THEN 'unchanged'
         ELSE 'updated' END AS merge_action"""


def _to_key_value(listings: DataFrame, alias: str) -> DataFrame:
    """Select the key columns and pack the values into a struct for null-safe comparison."""
    return listings.selectExpr(
        *LISTING_KEY, f"struct({', '.join(_VALUE_COLUMNS)}) AS {alias}"
    )


def _align_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    agg_exprs = (first(side, ignorenulls=True).alias(side) for side in ("old", "new"))
    return rows.groupBy(*key).agg(*agg_exprs)


def merge_listings(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` into ``target`` by listing key, adding a ``merge_action`` column.

    Keys must be unique within each input. The output is clustered by snapshot.
    """
    combined = _to_key_value(target, "old").unionByName(
        _to_key_value(source, "new"), allowMissingColumns=True
    )
    aligned = reduce_by_key_range(combined, STORED_KEY, _align_by_key)
    merged = aligned.selectExpr(
        *LISTING_KEY, "coalesce(new, old) AS winner", _MERGE_ACTION
    )
    return merged.select(*LISTING_KEY, "winner.*", "merge_action")


class RetainedHistory:
    """Listings partitioned by extraction day. ``merge_action`` reflects each day's last merge."""

    def __init__(self, folder: OutputFolder) -> None:
        schema = f"{listing_ddl()}, merge_action string"
        self.table = folder.partitioned(
            "retained_history", schema, partition_by_day(SNAPSHOT)
        )

    def start_from(self, archive: DataFrame) -> None:
        """Initialize the history with the first row per listing key, unless it already has data."""
        if not self.table.folders:
            deduped = deduplicate_by_key_range(archive, STORED_KEY, "listing_id")
            self.table.replace(
                deduped.withColumn("merge_action", lit("retained")), arranged=True
            )

    def merge(self, validated: DataFrame) -> None:
        """Upsert listings from a materialized table, rewriting only the affected day partitions."""
        days = self.table.partitions_of(validated)
        self.table.replace(
            merge_listings(self.table.read(days), validated), arranged=True
        )
