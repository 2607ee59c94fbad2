"""Exact, linearly interpolated quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    expr,
    floor,
    lit,
    percentile,
    struct,
    when,
)

from farefence.operators.ordering import with_running_totals
from farefence.operators.skew import HotKeys, find_hot_keys
from farefence.sources.workspace import materialize


def interpolate(lower: Column, upper: Column, position: Column) -> Column:
    """Linearly interpolate between the values at the floor and ceiling of ``position``."""
    fraction = position - floor(position)
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def ranked_quantile(
    value: Column, running_weight: Column, total_weight: Column, probability: float
) -> Column:
    """Build a quantile aggregate from each row's total weight and running weight in value order."""
    position = (total_weight - 1) * probability
    valid_value = when(total_weight > 0, value)
    lower = F.min(when(running_weight > floor(position), valid_value))
    upper = F.min(when(running_weight > ceil(position), valid_value))
    return interpolate(lower, upper, F.max(position))


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
    *,
    weight: str | None = None,
    also: Sequence[Column] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute the named quantiles of ``value_column`` and the aggregates in ``also`` per group.

    Nulls are ignored, and ``weight`` names an optional frequency column. Spark's ``percentile``
    buffers a group's values in memory, so it is used only for small groups. Hot groups are reduced
    to a histogram and ranked across tasks. Hot keys are detected unless ``hot`` is given.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    frequency = col(weight) if weight else lit(1)
    rows = hot.with_pieces(rows, "_group_pieces")
    small_group_value = when(col("_group_pieces") == 1, col(value_column))
    quantiles = percentile(
        small_group_value, [float(p) for p in probabilities.values()], frequency
    )
    groups = rows.groupBy(*keys).agg(quantiles.alias("_quantiles"), *also)
    if hot:
        hot_rows = rows.filter("_group_pieces > 1")
        hot_quantiles = _ranked_quantiles(
            hot_rows, keys, value_column, frequency, probabilities
        )
        groups = (
            groups.join(hot_quantiles, struct(*keys) == col("_group"), "left")
            .withColumn("_quantiles", coalesce("_ranked", "_quantiles"))
            .drop("_group", "_ranked")
        )
    quantile_columns = {
        name: expr(f"_quantiles[{index}]") for index, name in enumerate(probabilities)
    }
    return groups.withColumns(quantile_columns).drop("_quantiles")


def _ranked_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_column: str,
    frequency: Column,
    probabilities: Mapping[str, float],
) -> DataFrame:
    histogram = materialize(
        rows.filter(col(value_column).isNotNull())
        .groupBy(*keys, col(value_column).cast("double").alias("_value"))
        .agg(F.sum(frequency).alias("_weight"))
    )
    hot_keys = find_hot_keys(histogram, keys)
    ranked = with_running_totals(
        histogram, keys, ["_value"], {"weight": col("_weight")}, hot_keys
    )
    rank_columns = col("_value"), col("running_weight"), col("total_weight")
    quantiles = array(
        *(ranked_quantile(*rank_columns, p) for p in probabilities.values())
    )
    grouped = ranked.groupBy(*keys).agg(quantiles.alias("_ranked"))
    return grouped.select(struct(*keys).alias("_group"), "_ranked")
