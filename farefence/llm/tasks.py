"""Helpers for running Python functions over Arrow batches on the executors."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import farefence
from farefence.sources.filesystem import FileSystem
from farefence.sources.workspace import get_application_folder

Batches = Iterator[pa.RecordBatch]

# Processing a text takes several times its size in memory, so cap batches at this many bytes.
_BATCH_BYTES = 4 * 2**20

_shipped_to: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, even if it is installed only on the driver."""
    sc = spark.sparkContext
    package = Path(farefence.__file__).parent
    if sc.applicationId in _shipped_to or not package.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    path = f"{get_application_folder(spark)}/farefence-{uuid.uuid4().hex}.zip"
    FileSystem(spark, path).create(path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _shipped_to.add(sc.applicationId)


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over the texts as UTF-8 bytes, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def apply_text_udf(
    spark: SparkSession, func: Callable[[bytes], Any], return_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF with SQL type ``return_type``."""
    ship_library(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text) for text in iter_utf8_bytes(texts)], arrow_type)

    return arrow_udf(apply, spark_type)("text")


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence[Any]],
    schema: str,
    batch_bytes: int = _BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each Arrow record batch to produce the columns of ``schema``.

    Batches are split until they contain a single row or at most ``batch_bytes`` bytes.
    """
    ship_library(df.sparkSession)
    arrow_schema = pa.schema(to_arrow_type(DataType.fromDDL(schema)))

    def apply(batches: Batches) -> Batches:
        for batch in batches:
            if batch.nbytes > batch_bytes and len(batch) > 1:
                midpoint = len(batch) // 2
                yield from apply(
                    iter([batch.slice(0, midpoint), batch.slice(midpoint)])
                )
            elif len(batch):
                yield pa.record_batch(list(func(batch)), schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def chunk_by_size(
    items: Iterable, size_of: Callable[[Any], int], min_size: int
) -> Iterator[list]:
    """Yield chunks of consecutive items as they reach ``min_size``. The last may be smaller."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_of(item)
        if size >= min_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
