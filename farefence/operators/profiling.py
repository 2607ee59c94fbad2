"""Per-column statistics, each computed in a single aggregation over the table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    lit,
    map_from_arrays,
    sqrt,
    try_divide,
)

from farefence.operators.ordering import get_top_n
from farefence.operators.quantiles import exact_quantiles
from farefence.operators.relational import quote_identifier
from farefence.sources.literals import create_literal_df
from farefence.sources.workspace import materialize

NULL_WARNING_PERCENT = 10

_HASH_SQL_TEMPLATE = "if({0} IS NULL, NULL, xxhash64({0}))"
_SCREENED_ROWS = 1000
_DESCRIBED_QUANTILES = {
    "min_value": 0.0,
    "q1_value": 0.25,
    "median_value": 0.5,
    "q3_value": 0.75,
    "max_value": 1.0,
}


def profile_columns(
    rows: DataFrame,
    columns: Sequence[str],
    metrics: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row of metrics per column and group.

    Each metric is a SQL aggregate template with ``{0}`` as the column placeholder.
    """
    template = ", ".join(
        f"{aggregate} AS {name}" for name, aggregate in metrics.items()
    )
    structs_sql = ", ".join(
        f"struct({template.format(quote_identifier(column))})" for column in columns
    )
    profiles = map_from_arrays(lit(list(columns)), expr(f"array({structs_sql})"))
    return (
        rows.groupBy(*by)
        .agg(profiles.alias("profiles"))
        .select(*by, explode("profiles").alias("column_name", "profile"))
        .select(*by, "column_name", "profile.*")
    )


def count_flags(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the true and false values in each boolean column."""
    metrics = {"true_rows": "count_if({0})", "false_rows": "count_if(NOT {0})"}
    return profile_columns(rows, columns, metrics)


def count_nulls(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's data type and its null and non-null counts."""
    metrics = {
        "data_type": "typeof(first({0}))",
        "null_rows": "count(*) - count({0})",
        "filled_rows": "count({0})",
    }
    return profile_columns(rows, columns, metrics)


def audit_nulls(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank columns containing nulls by descending null count, flagging high null rates."""
    return rank_null_counts(count_nulls(rows, columns), len(columns))


def rank_null_counts(counts: DataFrame, num_columns: int) -> DataFrame:
    """Build the ``audit_nulls`` report from per-column ``null_rows`` and ``filled_rows`` counts."""
    total = "(null_rows + filled_rows)"
    audit = counts.filter("null_rows > 0").selectExpr(
        "column_name",
        "null_rows",
        f"100 * null_rows / {total} AS null_pct",
        f"if(100 * null_rows > {NULL_WARNING_PERCENT} * {total}, 'WARN', 'INFO') AS level",
    )
    return get_top_n(
        audit, [-col("null_rows"), "column_name"], num_columns, "audit_rank"
    )


def compute_hash_ranges(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each column's ``null_rows`` and its ``lowest`` and ``highest`` 64-bit value hash.

    The hashes are equal, or both null, for a constant column. Unlike a distinct count, this does
    not shuffle the values, and per-group ranges can be merged into a global range.
    """
    metrics = {
        "lowest": f"min({_HASH_SQL_TEMPLATE})",
        "highest": f"max({_HASH_SQL_TEMPLATE})",
        "null_rows": "count_if({0} IS NULL)",
    }
    return profile_columns(rows, columns, metrics, by)


def hash_or_null(column: str) -> Column:
    """Return the 64-bit hash of a column's value, preserving nulls."""
    return expr(_HASH_SQL_TEMPLATE.format(quote_identifier(column)))


def find_constant_candidates(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns with at most one distinct non-null value in a small sample of rows.

    A column that varies in the sample cannot be constant, so a full scan needs only the candidates.
    """
    sample = rows.select(*map(hash_or_null, columns)).take(_SCREENED_ROWS)
    return [
        c for i, c in enumerate(columns) if len({row[i] for row in sample} - {None}) < 2
    ]


def count_values(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Count the occurrences of each non-null value in each of the given string columns."""
    values_by_column = map_from_arrays(lit(list(columns)), array(*columns.values()))
    return (
        rows.select(explode(values_by_column).alias("column_name", "column_value"))
        .filter("column_value IS NOT NULL")
        .groupBy("column_name", "column_value")
        .agg(F.count("*").alias("row_count"))
    )


def describe(
    weighted_values: DataFrame, measure_names: Sequence[str], decimals: int = 1
) -> DataFrame:
    """Compute the count, mean, sample standard deviation and exact quartiles of each measure.

    ``weighted_values`` must have the columns ``measure_name``, ``value`` and ``weight``.
    """
    histogram = materialize(
        weighted_values.filter("value IS NOT NULL")
        .groupBy("measure_name", col("value").cast("double").alias("value"))
        .agg(F.sum("weight").alias("weight"))
    )
    count = F.sum("weight")
    total = expr("sum(weight * value)")
    squared_deviations = expr("sum(weight * value * value)") - total * total / count
    variance = try_divide(greatest(squared_deviations, lit(0)), count - 1)
    moments = [
        count.alias("value_count"),
        (total / count).alias("mean_value"),
        sqrt(variance).alias("std_value"),
    ]
    summary = exact_quantiles(
        histogram,
        ["measure_name"],
        "value",
        _DESCRIBED_QUANTILES,
        weight="weight",
        also=moments,
    )
    names = create_literal_df(
        weighted_values.sparkSession, zip(measure_names), "measure_name string"
    )
    statistics = ("mean_value", "std_value", *_DESCRIBED_QUANTILES)
    return names.join(summary, "measure_name", "left").selectExpr(
        "measure_name",
        "coalesce(value_count, 0) AS value_count",
        *(f"bround({name}, {decimals}) AS {name}" for name in statistics),
    )
