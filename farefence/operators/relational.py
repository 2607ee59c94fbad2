"""Small relational helpers."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, min_by


def quote_identifier(name: str) -> str:
    """Quote and escape a column name, such as one from a file header, for safe use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def select_existing(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in order, skipping duplicates and any missing from ``rows``."""
    existing = set(rows.columns)
    return rows.selectExpr(
        *(quote_identifier(name) for name in dict.fromkeys(names) if name in existing)
    )


def deduplicate(rows: DataFrame, keys: Sequence[str], order: str | Column) -> DataFrame:
    """Keep the row with the lowest ``order`` for each key, treating null keys as equal.

    Rows with a null ``order`` are dropped. Uses an aggregate rather than a window, so partial
    aggregation removes duplicates before the shuffle, even for heavily skewed keys.
    """
    value_columns = [
        quote_identifier(name) for name in rows.columns if name not in keys
    ]
    first_row = min_by(expr(f"struct({', '.join(value_columns)})"), order).alias(
        "_first"
    )
    deduplicated = (
        rows.groupBy(*keys)
        .agg(first_row)
        .filter("_first IS NOT NULL")
        .selectExpr(*keys, "_first.*")
    )
    return select_existing(deduplicated, rows.columns)
