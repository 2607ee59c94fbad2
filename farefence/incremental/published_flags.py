"""Incrementally update the published flags as daily files arrive.

Peers are matched within a snapshot, so each extraction day can be scored independently. A
late-arriving row changes the peers of already published listings, so its whole day is republished.

A large file contains a few late rows for many earlier days. To avoid reprocessing those days in
full, late rows are appended to the existing partitions. For days already scored in the same run,
only the markets with late rows are rescored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, xxhash64

from farefence.config import DEFAULTS, PricingConfig
from farefence.operators.ordering import deduplicate_by_key_range
from farefence.operators.relational import select_existing
from farefence.operators.skew import broadcast_if_small
from farefence.schema import MARKET_KEY, SNAPSHOT, STAGE_INPUTS, STORED_KEY, listing_ddl
from farefence.session import unsorted_writes
from farefence.sources.filesystem import FileSystem
from farefence.sources.outputs import OutputFolder
from farefence.sources.partitioned import PartitionedTable, partition_by_day
from farefence.sources.workspace import materialize, new_scratch_path, scratch_scope
from farefence.stages.features import with_row_features
from farefence.stages.ingest import check_columns, coerce_types, filter_valid_rows
from farefence.stages.urgency import score_listings

_PUBLISHED_SCHEMA = (
    "listing_id bigint, extraction_day date, last_drop_id bigint, window_used_mins int,"
    " peer_count bigint, peer_median_price double, final_flag string, urgency_label string,"
    " revenue_impact_est double"
)
_PRICED_SCHEMA = f"{_PUBLISHED_SCHEMA}, market bigint"
# Compact a day once it spans this many folders, so late rows do not accumulate small files.
MAX_DAY_FOLDERS = 8


def _hash_key(key: Sequence[str]) -> Column:
    """Hash nullable key columns into a compact join key. Collisions only cause redundant work."""
    return xxhash64(*key)


class PublishedFlags:
    """Validated listings from all processed file drops, and the flags derived from them."""

    def __init__(self, folder: OutputFolder, config: PricingConfig = DEFAULTS) -> None:
        self._config = config
        schema = f"listing_id bigint, {listing_ddl(STAGE_INPUTS)}"
        self.validated = folder.partitioned(
            "validated", schema, partition_by_day(SNAPSHOT)
        )
        self.flags = folder.partitioned(
            "published_flags", _PUBLISHED_SCHEMA, partition_by_day("extraction_day")
        )

    def apply(self, raw: DataFrame) -> None:
        """Ingest scraped rows one ``drop_id`` at a time, resuming from the first incomplete drop.

        The raw text is read and parsed in a single pass, regardless of the number of drops.
        """
        check_columns(raw)
        if self.flags.position is not None:
            raw = raw.filter(col("drop_id") > self.flags.position)
        typed = filter_valid_rows(
            coerce_types(select_existing(raw, ["drop_id", *self.validated.columns]))
        )
        spark = raw.sparkSession
        with scratch_scope(spark):
            staging_path = new_scratch_path(spark)
            with unsorted_writes(spark):
                typed.dropna(subset="drop_id").write.parquet(
                    staging_path, partitionBy="drop_id"
                )
            partition_dirs = FileSystem(spark, staging_path).names_in(staging_path)
            reader = spark.read.schema(typed.drop("drop_id").schema)
            scored_table = PartitionedTable(
                spark,
                new_scratch_path(spark),
                _PRICED_SCHEMA,
                partition_by_day("extraction_day"),
            )
            for drop_id in sorted(
                int(name.removeprefix("drop_id=")) for name in partition_dirs
            ):
                with scratch_scope(spark):
                    self._apply_drop(
                        reader.parquet(f"{staging_path}/drop_id={drop_id}"),
                        drop_id,
                        scored_table,
                    )

    def _apply_drop(
        self, incoming: DataFrame, drop_id: int, scored_table: PartitionedTable
    ) -> None:
        """Process one drop. ``scored_table`` holds this run's published rows and their markets."""
        days = self.validated.partitions_of(incoming)
        folders_by_day = self.validated.folders
        appendable_days = [
            day
            for day in days
            if 0 < len(folders_by_day.get(day, ())) < MAX_DAY_FOLDERS
        ]
        late_keys = (
            self._late_keys(incoming, appendable_days) if appendable_days else None
        )
        appended_days = self._retain(
            incoming, drop_id, days, appendable_days, late_keys
        )
        self._price(
            scored_table,
            drop_id,
            days,
            [day for day in appended_days if day in scored_table.folders],
            late_keys,
        )
        self.flags.replace(
            scored_table.read(days), days, position=drop_id, arranged=True
        )

    def _late_keys(self, incoming: DataFrame, days: list[str]) -> DataFrame:
        """Return the lowest incoming listing id per hashed listing key and market in ``days``."""
        late_rows = with_row_features(
            incoming.filter(partition_by_day(SNAPSHOT).isin(days)), self._config
        )
        grouped = late_rows.groupBy(
            _hash_key(STORED_KEY).alias("key"), _hash_key(MARKET_KEY).alias("market")
        )
        return broadcast_if_small(
            materialize(grouped.agg(F.min("listing_id").alias("late_id")))
        )

    def _retain(
        self,
        incoming: DataFrame,
        drop_id: int,
        days: list[str],
        appendable_days: list[str],
        late_keys: DataFrame | None,
    ) -> list[str]:
        """Store the first row per key and return the days appended to rather than rewritten.

        These are the ``appendable_days`` in which no late row can supersede an existing row.
        """
        merged, appended_days = incoming.withColumn("_stays", lit(False)), []
        if appendable_days:
            existing_keys = self.validated.read(appendable_days).select(
                "listing_id", *STORED_KEY
            )
            matched = materialize(
                existing_keys.join(late_keys, _hash_key(STORED_KEY) == col("key"))
            )
            conflict_days = self.validated.partitions_of(
                matched.filter("late_id <= listing_id")
            )
            appended_days = [day for day in appendable_days if day not in conflict_days]
            # These existing rows take precedence over their late duplicates and need no rewrite.
            retained = matched.filter(partition_by_day(SNAPSHOT).isin(appended_days))
            retained = retained.selectExpr(*existing_keys.columns, "true AS _stays")
            merged = merged.unionByName(retained, allowMissingColumns=True)
        rows_to_rewrite = self.validated.read(
            [day for day in days if day not in appended_days]
        )
        merged = rows_to_rewrite.withColumn("_stays", lit(False)).unionByName(merged)
        deduped = deduplicate_by_key_range(merged, STORED_KEY, "listing_id").filter(
            "NOT _stays"
        )
        if appended_days:
            self.validated.append_or_replace(
                deduped, appended_days, position=drop_id, arranged=True
            )
        else:
            self.validated.replace(deduped, position=drop_id, arranged=True)
        return appended_days

    def _price(
        self,
        scored_table: PartitionedTable,
        drop_id: int,
        days: list[str],
        incremental_days: list[str],
        late_keys: DataFrame | None,
    ) -> None:
        """Rescore ``days``. For ``incremental_days``, rescore only the markets with late rows."""
        listings = self.validated.read(
            [day for day in days if day not in incremental_days]
        )
        unchanged = scored_table.read(incremental_days)
        if incremental_days:
            markets = late_keys.select("market").distinct()
            features = with_row_features(
                self.validated.read(incremental_days), self._config
            )
            changed = features.join(
                markets, _hash_key(MARKET_KEY) == col("market"), "left_semi"
            )
            listings = listings.unionByName(
                materialize(changed.select(listings.columns))
            )
            unchanged = unchanged.join(markets, "market", "left_anti")
        key_columns = {
            "extraction_day": to_date(SNAPSHOT),
            "market": _hash_key(MARKET_KEY),
        }
        scored = score_listings(listings, self._config).withColumns(key_columns)
        current = scored.unionByName(unchanged, allowMissingColumns=True)
        scored_table.replace(current.withColumn("last_drop_id", lit(drop_id)), days)
