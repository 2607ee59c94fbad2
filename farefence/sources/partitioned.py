"""A Parquet table with atomic partition updates, for incremental jobs.

Spark's dynamic partition overwrite deletes a partition before its replacement is in place, and it
cannot truncate one. Here every write goes to a new folder and becomes visible once committed to
the table's journal. Replaced files are retained, so concurrent readers are unaffected.
"""

import uuid
from collections.abc import Collection
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat_ws, date_format, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from farefence.session import configure_session, small_splits
from farefence.sources.filesystem import FileSystem, VersionedJsonStore

ROUTE_BUCKETS = 2
_PARTITION_COLUMN = "partition"


def partition_by_day(column: str) -> Column:
    """Partition by the date of a timestamp. Nulls go to the ``undated`` partition."""
    return coalesce(date_format(column, "yyyy-MM-dd"), lit("undated"))


def partition_by_journey(route_buckets: int) -> Column:
    """Partition trips by journey date and route hash. A table's bucket count must not change."""
    return concat_ws(
        "-", partition_by_day("doj"), pmod(xxhash64("route_number"), route_buckets)
    )


def partition_by_month(column: str) -> Column:
    """Partition by the month of a timestamp. Nulls go to the ``undated`` partition."""
    return coalesce(date_format(column, "yyyy-MM"), lit("undated"))


class PartitionedTable:
    """A single-writer table. ``partition_expr`` must produce a path-safe value for each row.

    A write may include a source offset as ``position``, such as a batch ID. Writes at or before
    the last committed offset are skipped, which makes replays idempotent. Reading an existing
    table requires only its path.

    Rows are shuffled by partition before writing. Set ``arranged`` to skip the shuffle when they
    are already distributed into tasks of bounded size that each cover few table partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_expr: Column | None = None,
    ) -> None:
        configure_session(spark)
        self._spark = spark
        self._path = path
        self._files = FileSystem(spark, path)
        self._journal = VersionedJsonStore(spark, f"{path}/journal")
        self._ddl = schema or self._journal.content["schema"]
        self._schema = StructType.fromDDL(self._ddl)
        self._balance_by = [] if partition_expr is None else [_PARTITION_COLUMN]
        partition_value = (
            lit("all") if partition_expr is None else partition_expr.cast("string")
        )
        self._partition = partition_value.alias(_PARTITION_COLUMN)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a ``PartitionedTable`` exists at ``path``."""
        return FileSystem(spark, path).exists(f"{path}/journal")

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return self._schema.names

    @property
    def folders(self) -> dict[str, list[str]]:
        """A mapping from each partition to its current data folders, relative to the table path."""
        return self._journal.content.get("folders", {})

    @property
    def position(self) -> int | None:
        """The last committed source offset, if any."""
        return self._journal.content.get("position")

    def has_applied(self, position: int | None) -> bool:
        """Return whether the write at the given source offset has already been committed."""
        return None not in (position, self.position) and position <= self.position

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partitions of ``df``. The list is no larger than the journal's."""
        return sorted(
            partition
            for (partition,) in df.select(self._partition).distinct().collect()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of the whole table by default."""
        selected_partitions = self.folders if partitions is None else partitions
        paths = [
            f"{self._path}/{folder}"
            for partition in selected_partitions
            for folder in self.folders.get(partition, ())
        ]
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*paths)

    def append(
        self, df: DataFrame, position: int | None = None, arranged: bool = False
    ) -> None:
        """Append rows without rewriting existing data."""
        if not self.has_applied(position):
            new_folders = self._write(df, arranged).items()
            updates = {
                partition: [*self.folders.get(partition, ()), folder]
                for partition, folder in new_folders
            }
            self._commit({**self.folders, **updates}, position)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] = (),
        position: int | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``partitions``."""
        if not self.has_applied(position):
            updates = {
                partition: [folder]
                for partition, folder in self._write(df, arranged).items()
            }
            retained_folders = {
                partition: self.folders[partition]
                for partition in self.folders.keys() - set(partitions)
            }
            self._commit({**retained_folders, **updates}, position)

    def append_or_replace(
        self,
        df: DataFrame,
        append_to: Collection[str],
        position: int | None = None,
        arranged: bool = False,
    ) -> None:
        """Append to the partitions in ``append_to`` and overwrite the others present in ``df``."""
        if not self.has_applied(position):
            retained_folders = {
                partition: self.folders.get(partition, ()) for partition in append_to
            }
            new_folders = self._write(df, arranged).items()
            updates = {
                partition: [*retained_folders.get(partition, ()), folder]
                for partition, folder in new_folders
            }
            self._commit({**self.folders, **updates}, position)

    def _write(self, df: DataFrame, arranged: bool) -> dict[str, str]:
        write_dir = f"data/{uuid.uuid4().hex}"
        keyed_df = df.to(self._schema).select("*", self._partition)
        # Rebalancing splits a large partition over many files and writes a small one as one file.
        balanced_df = (
            keyed_df if arranged else keyed_df.hint("rebalance", *self._balance_by)
        )
        # Sort explicitly: Spark skips its own sort while another thread is in ``unsorted_writes``.
        sorted_df = balanced_df.sortWithinPartitions(_PARTITION_COLUMN)
        with small_splits(df.sparkSession) if arranged else nullcontext():
            sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(
                f"{self._path}/{write_dir}"
            )
        folder_names = self._files.names_in(f"{self._path}/{write_dir}")
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{write_dir}/{name}"
            for name in folder_names
        }

    def _commit(self, folders: dict[str, list[str]], position: int | None) -> None:
        latest_position = self.position if position is None else position
        self._journal.save(
            {"schema": self._ddl, "folders": folders, "position": latest_position}
        )
