"""Read and write a tokenized corpus as binary shard files, in ascending ``doc_id`` order.

Shard layout (little-endian): magic bytes, the document count and non-null id count (64 bits each),
the document ids and token counts (64 bits each), the Simple-8b encoded tokens, and a CRC-32 of all
preceding bytes. A Parquet manifest in the same folder lists each shard and its corpus offset.
The manifest is written last, and unlisted files, such as those left by failed tasks, are ignored.
"""

import itertools
import struct
import uuid
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id, xxhash64

from farefence.llm.simple8b import PackedIds
from farefence.llm.tasks import (
    Batches,
    chunk_by_size,
    map_batches,
    ship_library,
    iter_utf8_bytes,
)
from farefence.llm.tokenizing import ID_BYTES, ID_TYPE, TextEncoder
from farefence.operators.ordering import with_running_totals
from farefence.operators.skew import find_hot_keys
from farefence.session import get_shuffle_partitions
from farefence.sources.filesystem import FileSystem
from farefence.sources.workspace import materialize

SHARD_TOKENS = 2**21

_MAGIC = b"S8BTOK01"
_HEADER = struct.Struct("<8sQQ")
_CHECKSUM = struct.Struct("<I")
_WRITE_RESULT_SCHEMA = (
    "file string, task int, number int, n_documents bigint, n_tokens bigint"
)

_Document = tuple[int | None, bytes]


def write_token_shards(
    docs: DataFrame, folder: str, encoder: TextEncoder, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Tokenize every row, write the shards to ``folder``, and return the manifest.

    ``folder`` must not already contain a corpus, and must be accessible to both Spark and Arrow on
    every executor. A shard is closed once it reaches ``shard_tokens``; documents are never split
    across shards. A null or empty text encodes to just the end id. Rows with a duplicate ``doc_id``
    are all written, ordered by a hash of their text, and null ids sort last. Empty input produces
    an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    filesystem = FileSystem(spark, folder)
    if filesystem.exists(_get_manifest_path(folder)):
        raise FileExistsError(_get_manifest_path(folder))
    ship_library(spark)
    # The input partition id is the final tiebreaker, so even identical rows can span several tasks.
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text"), "split"
    write_shards = partial(
        _write_partition_shards, filesystem.uri_of(folder), encoder, shard_tokens
    )
    shard_stats = materialize(
        docs.select(
            col("doc_id").cast("bigint"), "text", spark_partition_id().alias("split")
        )
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shards, _WRITE_RESULT_SCHEMA)
        .withColumn("corpus", lit(0))
    )
    measures = {"tokens": col("n_tokens")}
    hot_keys = find_hot_keys(shard_stats, ["corpus"])
    with_running_totals(
        shard_stats, ["corpus"], ["task", "number"], measures, hot_keys
    ).selectExpr(
        "file", "running_tokens - n_tokens AS start", "n_tokens", "n_documents"
    ).write.parquet(
        _get_manifest_path(folder)
    )
    return spark.read.parquet(_get_manifest_path(folder))


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and binary ``ids``.

    A corrupt shard fails the job.
    """
    uri = FileSystem(spark, folder).uri_of(folder)

    def read_shard(batch: pa.RecordBatch) -> list:
        (shard,) = batch.to_pylist()
        filesystem, path = _resolve_filesystem(uri)
        with filesystem.open_input_stream(f"{path}/{shard['file']}") as stream:
            doc_ids, lengths, packed = parse_shard(stream.readall())
        offsets = np.append(0, np.cumsum(lengths))
        buffers = [
            None,
            pa.py_buffer(offsets * ID_BYTES),
            pa.py_buffer(packed.decode()),
        ]
        token_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
        return [doc_ids, shard["start"] + offsets[:-1], lengths, token_ids]

    manifest = spark.read.parquet(_get_manifest_path(folder)).select("file", "start")
    return map_batches(
        manifest.repartition(get_shuffle_partitions(spark), "file"),
        read_shard,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        batch_bytes=0,
    )


def serialize_shard(documents: list[_Document]) -> bytes:
    """Serialize ``(doc_id, tokens)`` pairs as a shard. Documents with a null id must come last."""
    doc_ids = [doc_id for doc_id, _ in documents if doc_id is not None]
    lengths = list(map(_count_tokens, documents))
    token_ids = np.frombuffer(b"".join(tokens for _, tokens in documents), ID_TYPE)
    content = (
        _HEADER.pack(_MAGIC, len(documents), len(doc_ids))
        + np.array(doc_ids + lengths, "<i8").tobytes()
        + PackedIds.encode(token_ids).to_bytes()
    )
    return content + _CHECKSUM.pack(zlib.crc32(content))


def parse_shard(content: bytes) -> tuple[list[int | None], np.ndarray, PackedIds]:
    """Validate a shard and return its document ids, token counts and packed tokens."""
    body = memoryview(content)[: -_CHECKSUM.size]
    checksum = content[-_CHECKSUM.size :]
    if not content.startswith(_MAGIC) or _CHECKSUM.pack(zlib.crc32(body)) != checksum:
        raise ValueError("Not a token shard, or a damaged one")
    _, num_docs, num_ids = _HEADER.unpack_from(body)
    index = np.frombuffer(body, "<i8", num_ids + num_docs, _HEADER.size)
    doc_ids = index[:num_ids].tolist() + [None] * (num_docs - num_ids)
    return (
        doc_ids,
        index[num_ids:],
        PackedIds.from_bytes(body[_HEADER.size + index.nbytes :]),
    )


def _get_manifest_path(folder: str) -> str:
    return f"{folder}/manifest.parquet"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_partition_shards(
    uri: str, encoder: TextEncoder, shard_tokens: int, batches: Batches
) -> Batches:
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    documents = itertools.chain.from_iterable(
        zip(
            batch["doc_id"].to_pylist(),
            encoder(iter_utf8_bytes(batch["text"])),
            strict=True,
        )
        for batch in batches
    )
    for shard_index, shard in enumerate(
        chunk_by_size(documents, _count_tokens, shard_tokens)
    ):
        filename = f"tokens-{partition_id:07d}-{shard_index:06d}-{attempt_id}.s8b"
        with filesystem.open_output_stream(f"{path}/{filename}") as stream:
            stream.write(serialize_shard(shard))
        yield pa.record_batch(
            {
                "file": [filename],
                "task": pa.array([partition_id], pa.int32()),
                "number": pa.array([shard_index], pa.int32()),
                "n_documents": [len(shard)],
                "n_tokens": [sum(map(_count_tokens, shard))],
            }
        )


def _count_tokens(document: _Document) -> int:
    return len(document[1]) // ID_BYTES
