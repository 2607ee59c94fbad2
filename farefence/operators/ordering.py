"""Ranks, running totals and lag/lead values, without sorting a large group in one task.

Rows are range-partitioned by sort key into ranges of roughly equal size. Each range is processed
independently, then offset by the totals of the preceding ranges.
"""

import itertools
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from farefence.operators.relational import deduplicate
from farefence.operators.skew import HotKeys, max_group_rows, compute_num_partitions
from farefence.sources.workspace import materialize

# Ascending sort keys. Negate a numeric column to sort it in descending order.
Order = Sequence[str | Column]

_RANGE_ID_COLUMN = "_slice"
# Maximum number of range boundaries to inline as literals in the query plan.
INLINE_CUTS = 10_000
_SAMPLES_PER_RANGE = 20
_LOSSLESS_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _sort_key(order: Order) -> Column:
    columns = (col(column) if isinstance(column, str) else column for column in order)
    return struct(*(column.alias(f"k{index}") for index, column in enumerate(columns)))


def _split_into_ranges(table: DataFrame, order: Order) -> tuple[DataFrame, int]:
    """Return the table with a range ID column, and the number of ranges.

    Range IDs must be stable across evaluations, which ``repartitionByRange`` does not guarantee.
    The boundaries are therefore inlined in the plan or, if too many, the result is materialized.
    """
    size = table.count()
    num_ranges = _compute_num_ranges(table.sparkSession, size)
    if num_ranges > INLINE_CUTS:
        partitioned = table.repartitionByRange(num_ranges, *order)
        return (
            materialize(partitioned.withColumn(_RANGE_ID_COLUMN, spark_partition_id())),
            num_ranges,
        )
    return (
        _with_range_id(
            table, order, _compute_range_boundaries(table, order, size, num_ranges)
        ),
        num_ranges,
    )


def _compute_num_ranges(spark: SparkSession, size: int) -> int:
    parallelism = min(spark.sparkContext.defaultParallelism, size // _SAMPLES_PER_RANGE)
    return max(parallelism, size // max_group_rows(spark) + 1)


def _compute_range_boundaries(
    table: DataFrame, order: Order, size: int, num_ranges: int
) -> list[str]:
    """Sample the sort keys and return the lower bound of each range after the first, as JSON."""
    sample_size = num_ranges * _SAMPLES_PER_RANGE
    keys = table.select(_sort_key(order).alias("key"))
    sample = (
        keys.sample(fraction=min(sample_size / max(size, 1), 1.0), seed=0)
        .orderBy("key")
        .limit(2 * sample_size)
        .select(to_json("key", _LOSSLESS_JSON_OPTIONS))
        .collect()
    )
    return (
        [sample[len(sample) * n // num_ranges][0] for n in range(1, num_ranges)]
        if sample
        else []
    )


def _with_range_id(
    table: DataFrame, order: Order, json_boundaries: Sequence[str]
) -> DataFrame:
    keyed = table.withColumn("_key", _sort_key(order))
    num_ranges = len(json_boundaries) + 1
    boundaries_schema = ArrayType(keyed.schema["_key"].dataType)
    boundaries = from_json(
        lit(f"[{','.join(json_boundaries)}]"), boundaries_schema, _LOSSLESS_JSON_OPTIONS
    )

    def advance_search(index: Column, step: Column) -> Column:
        can_advance = get(boundaries, index + step - 1) <= col("_key")
        return when(can_advance, index + step).otherwise(index)

    # Binary search for the number of boundaries at or below each row's key. Coalesce makes the
    # result non-nullable; otherwise a join on it would repeat the search in a not-null filter.
    steps = lit([2**power for power in reversed(range(num_ranges.bit_length()))])
    range_id = coalesce(aggregate(steps, lit(0), advance_search), lit(0))
    return keyed.withColumn(_RANGE_ID_COLUMN, range_id).drop("_key")


def reduce_by_key_range(
    rows: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    size: int | None = None,
) -> DataFrame:
    """Reduce wide rows by key, leaving the result range-partitioned by ``keys``.

    ``reduce_fn`` takes a DataFrame and grouping columns and returns one row per group. Rows are
    shuffled once, no task sorts a whole input split, and the result can be written without
    repartitioning. If a hot key fills a range, or there are too many boundaries to inline, rows
    are instead reduced first and repartitioned afterwards. The keys are sampled eagerly, and
    ``rows`` is counted unless ``size`` is given.
    """
    size = rows.count() if size is None else size
    num_ranges = compute_num_partitions(rows.sparkSession, size)
    if num_ranges == 1:
        return reduce_fn(rows, keys)
    boundaries = (
        _compute_range_boundaries(rows, keys, size, num_ranges)
        if num_ranges <= INLINE_CUTS
        else []
    )
    if len(set(boundaries)) < num_ranges - 1:
        return reduce_fn(rows, keys).repartitionByRange(num_ranges, *keys)
    partitioned = _with_range_id(rows, keys, boundaries).repartitionById(
        num_ranges, _RANGE_ID_COLUMN
    )
    return reduce_fn(partitioned, [*keys, _RANGE_ID_COLUMN]).drop(_RANGE_ID_COLUMN)


def deduplicate_by_key_range(
    rows: DataFrame, keys: Sequence[str], order: str | Column, size: int | None = None
) -> DataFrame:
    """Apply ``deduplicate``, range-partitioning the result with ``reduce_by_key_range``."""
    return reduce_by_key_range(
        rows, keys, lambda df, group_keys: deduplicate(df, group_keys, order), size
    )


def with_global_row_number(
    table: DataFrame, order: Order, name: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers and return the rows in that order.

    ``table`` is scanned more than once, so it should be materialized.
    """
    with_range_ids, num_ranges = _split_into_ranges(table, order)
    range_sizes = dict(with_range_ids.groupBy(_RANGE_ID_COLUMN).count().collect())
    prefix_sums = itertools.accumulate(
        (range_sizes.get(n, 0) for n in range(num_ranges)), initial=start - 1
    )
    offsets = from_json(lit(json.dumps(list(prefix_sums))), "array<bigint>")
    local_row_number = row_number().over(
        Window.partitionBy(_RANGE_ID_COLUMN).orderBy(*order)
    )
    return (
        with_range_ids.repartitionById(num_ranges, _RANGE_ID_COLUMN)
        .withColumn(name, offsets[col(_RANGE_ID_COLUMN)] + local_row_number)
        .drop(_RANGE_ID_COLUMN)
    )


def get_top_n(rows: DataFrame, order: Order, count: int, name: str) -> DataFrame:
    """Return the first ``count`` rows, ranked from 1. Each task emits only its local top rows."""
    top_rows = rows.orderBy(*order).limit(count)
    entries = collect_list(
        struct(_sort_key(order).alias("key"), struct("*").alias("row"))
    )
    sorted_entries = top_rows.agg(sort_array(entries).alias("entries"))
    indexed = sorted_entries.select(posexplode("entries").alias("index", "entry"))
    return indexed.select("entry.row.*", (col("index") + 1).alias(name))


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    amounts: Mapping[str, Column],
    hot: HotKeys,
) -> DataFrame:
    """Add running and overall totals of each amount within each group.

    Each amount produces ``running_<name>``, which includes the current row, and ``total_<name>``.
    Amounts must not be null. Ties in ``order`` are broken arbitrarily.
    """
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {}
    for name, amount in amounts.items():
        columns[f"running_{name}"] = F.sum(amount).over(running_window)
        columns[f"total_{name}"] = F.sum(amount).over(total_window)
    if not hot:
        return rows.withColumns(columns)
    regular_rows, hot_rows = hot.split(rows)
    hot_result = _compute_running_totals_by_range(
        materialize(hot_rows), keys, order, amounts
    )
    return regular_rows.withColumns(columns).unionByName(hot_result)


def _compute_running_totals_by_range(
    table: DataFrame, keys: Sequence[str], order: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    with_range_ids, _ = _split_into_ranges(table, [xxhash64(*keys), *order])
    with_range_ids = with_range_ids.withColumn("_group", struct(*keys))
    partition_keys = ["_group", _RANGE_ID_COLUMN]

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy(_RANGE_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_totals = with_range_ids.groupBy(*partition_keys).agg(
        *(F.sum(a).alias(name) for name, a in amounts.items())
    )
    offsets = range_totals.select(
        *partition_keys,
        *(
            F.sum(name).over(preceding_window).alias(f"running_{name}")
            for name in amounts
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in amounts),
    )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": coalesce(f"running_{name}", lit(0))
        + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    # The window already requires a shuffle on these keys, so a sort-merge join can share it.
    return (
        with_range_ids.join(offsets.hint("merge"), partition_keys)
        .withColumns(running_totals)
        .drop(*partition_keys)
    )


def rank_within_groups(
    rows: DataFrame, keys: Sequence[str], order: Order, name: str, hot: HotKeys
) -> DataFrame:
    """Add a row number within each group, starting at 1."""
    counted = with_running_totals(rows, keys, order, {name: lit(1)}, hot)
    return counted.withColumnRenamed(f"running_{name}", name).drop(f"total_{name}")


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    columns: Sequence[str],
    hot: HotKeys,
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the lag and lead of ``columns`` in each group."""
    values = struct(*columns)
    window = Window.partitionBy(*keys).orderBy(*order)
    neighbours = {
        "previous": lag(values).over(window),
        "next": lead(values).over(window),
    }
    if not hot:
        return rows.withColumns(neighbours)

    regular_rows, hot_rows = hot.split(rows)
    ranked = rank_within_groups(materialize(hot_rows), keys, order, "_place", hot)
    hot_result = ranked = materialize(ranked.withColumn("_group", struct(*keys)))
    for name, offset in (("previous", 1), ("next", -1)):
        shifted_rank = (col("_place") + offset).alias("_place")
        neighbour = ranked.select("_group", shifted_rank, values.alias(name))
        hot_result = hot_result.join(neighbour, ["_group", "_place"], "left")
    return regular_rows.withColumns(neighbours).unionByName(
        hot_result.drop("_group", "_place")
    )
