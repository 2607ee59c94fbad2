"""Detect hot keys and mitigate data skew with salting.

Operators take a ``HotKeys`` and apply the more expensive skew handling to those keys only. Which
keys are classified as hot affects partitioning, never the result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from farefence.operators.relational import alias_columns
from farefence.session import get_shuffle_partitions
from farefence.sources.workspace import materialize

GROUP_ROWS_SETTING = "spark.farefence.maxGroupRows"
BROADCAST_BYTES_SETTING = "spark.farefence.maxBroadcastBytes"
DEFAULT_GROUP_ROWS = 100_000
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Maximum number of hot keys inlined in the query plan. Any others require a lookup table.
INLINE_KEYS = 1000
# Expected sample count for a key at the row limit; enough to estimate its size to a few percent.
_SAMPLED_ROWS_AT_LIMIT = 400


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key assigned to a single task."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def compute_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return the partition count: 1 if ``rows`` fit, otherwise at least the default parallelism."""
    min_partitions = -(-rows // max_group_rows(spark))
    return (
        max(min_partitions, spark.sparkContext.defaultParallelism)
        if min_partitions > 1
        else 1
    )


@dataclass(frozen=True)
class HotKeys:
    """Hashes of hot key values, with the number of salt buckets for each.

    Falsy if there are no hot keys. Those in ``heaviest`` are inlined as literals in the query plan.
    If there are more, the materialized table ``sizes`` holds them all as ``_hash`` and ``_pieces``.
    """

    key: Sequence[str] = ()
    heaviest: Mapping[int, int] = field(default_factory=dict)
    sizes: DataFrame | None = None

    def __bool__(self) -> bool:
        return bool(self.heaviest) or self.sizes is not None

    def __or__(self, other: Self) -> Self:
        sizes = other.sizes if self.sizes is None else self.sizes
        if self.sizes is not None and other.sizes is not None:
            grouped = self.sizes.unionByName(other.sizes).groupBy("_hash")
            sizes = materialize(grouped.agg(F.max("_pieces").alias("_pieces")))
        return HotKeys(
            self.key or other.key, {**self.heaviest, **other.heaviest}, sizes
        )

    def with_pieces(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the salt bucket count for each row's key, which is 1 unless the key is hot."""
        if self.sizes is None:
            return rows.withColumn(name, self._inline_pieces)
        # Inlined keys need no lookup, so join them on partition ID to avoid skewing this join.
        join_key = when(col(name) > 1, spark_partition_id()).otherwise(
            xxhash64(*self.key)
        )
        return (
            rows.withColumn(name, self._inline_pieces)
            .withColumn("_hash", join_key)
            .join(self._lookup, "_hash", "left")
            .withColumn(name, expr(f"if({name} > 1, {name}, coalesce(_pieces, 1))"))
            .drop("_hash", "_pieces")
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` by key into a (non-hot, hot) pair of DataFrames."""
        sized = self.with_pieces(rows, "_split")
        return sized.filter("_split = 1").drop("_split"), sized.filter(
            "_split > 1"
        ).drop("_split")

    @property
    def _inline_pieces(self) -> Column:
        if not self.heaviest:
            return lit(1)
        hash_expr = f"xxhash64({', '.join(self.key)})"
        hot_hashes = ", ".join(f"{key_hash}L" for key_hash in self.heaviest)
        entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.heaviest.items()
        )
        return expr(
            f"if({hash_expr} IN ({hot_hashes}), map({entries})[{hash_expr}], 1)"
        )

    @cached_property
    def _lookup(self) -> DataFrame:
        return broadcast_if_small(self.sizes)


NO_HOT_KEYS = HotKeys()


def find_hot_keys(rows: DataFrame, key: Sequence[str], fan_out: int = 1) -> HotKeys:
    """Find hot keys by estimating the group sizes of ``rows`` in one pass over the key columns.

    ``fan_out`` is the number of output rows that each input row will produce.
    """
    return find_hot_keys_by_side(rows, key, lit(True), fan_out)[0]


def find_hot_keys_by_side(
    rows: DataFrame, key: Sequence[str], predicate: Column, fan_out: int = 1
) -> tuple[HotKeys, HotKeys]:
    """Find hot keys separately for rows where ``predicate`` is true and false, in one pass."""
    limit = max(max_group_rows(rows.sparkSession) // fan_out, 1)
    fraction = min(_SAMPLED_ROWS_AT_LIMIT / limit, 1.0)
    sizes = (
        rows.sample(fraction=fraction, seed=0)
        .groupBy(predicate.alias("side"), xxhash64(*key).alias("_hash"))
        .agg(ceil(F.count("*") / (limit * fraction)).cast("int").alias("_pieces"))
        .filter("_pieces > 1")
    )
    top_keys = sizes.orderBy(desc("_pieces"), "_hash").take(INLINE_KEYS + 1)
    lookup = materialize(sizes) if len(top_keys) > INLINE_KEYS else None

    def build_hot_keys(target: bool) -> HotKeys:
        inline = {
            key_hash: n
            for side, key_hash, n in top_keys[:INLINE_KEYS]
            if side == target
        }
        table = (
            None
            if lookup is None
            else lookup.filter(col("side") == target).drop("side")
        )
        return HotKeys(key, inline, table)

    return build_hot_keys(True), build_hot_keys(False)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has at most half that many partitions."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() * 2 <= cores else rows


class SaltSpec(NamedTuple):
    """Salting settings for one join side: its hot keys and columns that vary within a hot key."""

    hot: HotKeys = NO_HOT_KEYS
    spread_by: Sequence[str] = ()


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_salt: SaltSpec,
    right_salt: SaltSpec = SaltSpec(),
    how: str = "inner",
    min_tasks: int = 1,
) -> DataFrame:
    """Equi-join two DataFrames, salting hot keys to distribute them across tasks.

    Each row on a salted side is assigned one bucket and the other side is replicated to all
    buckets, so every pair still matches exactly once. Salts are hashes, so task retries are
    deterministic. A left outer join may be salted on the left only. ``min_tasks`` raises the
    parallelism of a join whose output is much larger than its inputs.
    """
    if how not in ("inner", "left") or (how == "left" and right_salt.hot):
        raise ValueError("Salting would repeat the unmatched rows of this join")
    salt_columns = []
    if left_salt.hot:
        left, right = _apply_salt(left, right, left_salt, "_left_piece")
        salt_columns.append("_left_piece")
    if right_salt.hot:
        right, left = _apply_salt(right, left, right_salt, "_right_piece")
        salt_columns.append("_right_piece")
    if not salt_columns and min_tasks == 1:
        return left.join(right, list(on), how)
    # An explicit partition count stops AQE from coalescing small inputs that have a large output.
    keys = [*on, *salt_columns]
    tasks = max(get_shuffle_partitions(left.sparkSession), min_tasks)
    left = left.repartition(tasks, *keys)
    right = right.repartition(tasks, *keys)
    return left.join(right.hint("merge"), keys, how).drop(*salt_columns)


def _apply_salt(
    skewed: DataFrame, other: DataFrame, salt: SaltSpec, name: str
) -> tuple[DataFrame, DataFrame]:
    skewed = salt.hot.with_pieces(skewed, name)
    other = salt.hot.with_pieces(other, name)
    return (
        skewed.withColumn(name, pmod(F.hash(*salt.spread_by), name)),
        other.withColumn(name, explode(sequence(lit(0), col(name) - 1))),
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    salt: SaltSpec,
) -> DataFrame:
    """Add aggregates over each row's group. The keys must not be null.

    Uses a window if there are no hot keys; otherwise aggregates first and joins back with salting.
    """
    if not salt.hot:
        window = Window.partitionBy(*keys)
        return rows.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
    return salted_join(
        rows, rows.groupBy(*keys).agg(*alias_columns(aggregates)), keys, salt
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Check if a stored table fits the broadcast limit; skip the scan if its files exceed it."""
    limit = int(
        table.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    if table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() >= limit:
        return False
    return (
        table.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    ) < limit


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if it fits the broadcast limit."""
    return broadcast(table) if fits_broadcast(table) else table


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a stored lookup table that has one row per join key.

    Uses a broadcast join if the table fits the broadcast limit, and a salted join otherwise.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(on), how)
    return salted_join(
        rows, lookup, on, SaltSpec(find_hot_keys(rows, on), spread_by), how=how
    )
