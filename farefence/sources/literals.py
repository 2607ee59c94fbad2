"""Build DataFrames from small in-memory datasets, such as a log or a list of labels."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow, so that reading it needs no Python workers on the executors."""
    struct_type = StructType.fromDDL(schema)
    column_values = list(zip(*rows, strict=True)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table(dict(zip(struct_type.names, column_values, strict=True))), struct_type
    )
