"""Pack documents into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which under per-document
masking is the sum of the squared lengths. Pieces are placed longest first, each into the best open
sequence with enough capacity in all three dimensions. The two scoring heuristics are from
Panigrahy et al., "Heuristics for Vector Bin Packing" (2011).

Pieces are hash-partitioned into pools that are packed independently. Each pool is a representative
sample of the lengths, so the overhead is about one partially filled sequence per pool.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from farefence.llm.tasks import map_batches, ship_library, iter_utf8_bytes
from farefence.llm.tokenizing import ID_BYTES, TextEncoder
from farefence.operators.skew import find_hot_keys
from farefence.sources.workspace import materialize

POOL_PIECES = 12_000

# Tokens dominate the score; document count and attention cost only break near-ties.
WEIGHTS = (1.0, 1e-4, 1e-4)

# A rule scores candidate sequences (lower is better) from their residual capacity after placement
# and the piece's demand. Both are expressed as fractions of the capacities.
Rule = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def residual_norm(
    left: np.ndarray, need: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Score sequences by the weighted squared L2 norm of their residual capacity."""
    return weights @ left**2


def dot_product(left: np.ndarray, need: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score sequences by the weighted dot product of residual capacity and the piece's demand."""
    return (weights * need) @ left


@dataclass(frozen=True)
class Capacity:
    """Per-sequence capacity limits. ``attention`` defaults to the cost of one full-length piece."""

    tokens: int = 4096
    documents: int = 512
    attention: int | None = None

    def __post_init__(self) -> None:
        if min(self.vector) < 1:
            raise ValueError("Every capacity must be positive")

    @property
    def vector(self) -> tuple[int, int, int]:
        """The limits as a (tokens, documents, attention cost) tuple."""
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.vector[2]))


def split_into_pieces(
    docs: DataFrame, encoder: TextEncoder, capacity: Capacity = Capacity()
) -> DataFrame:
    """Tokenize each document, splitting it only if it is too long for one sequence.

    Returns ``doc_id``, the zero-based ``piece`` index, the ``start`` offset in the document,
    ``length``, and the token ``ids`` as bytes. Null or empty text yields only the end-of-document
    token. Duplicate rows and rows with a null ID are processed normally. Other columns are ignored.
    """
    max_length = capacity.longest_piece

    def split_batch(batch: pa.RecordBatch) -> list:
        pieces = []
        encoded = encoder(iter_utf8_bytes(batch["text"]))
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
            for piece_idx, start in enumerate(
                range(0, len(ids) // ID_BYTES, max_length)
            ):
                chunk = ids[start * ID_BYTES : (start + max_length) * ID_BYTES]
                pieces.append((doc_id, piece_idx, start, len(chunk) // ID_BYTES, chunk))
        return list(zip(*pieces, strict=True))

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(docs.select("doc_id", "text"), split_batch, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: Capacity = Capacity(),
    rule: Rule = residual_norm,
    weights: tuple[float, float, float] = WEIGHTS,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, with no gaps within a sequence.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Other columns are preserved, except
    that existing ``sequence_id`` and ``offset`` columns are replaced. Equal-length pieces are
    placed in ``doc_id`` order, and score ties go to the earliest opened sequence. Empty input
    returns an empty result.
    """
    ship_library(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    keyed = materialize(
        pieces.select(
            struct("*").alias("row"),
            xxhash64("doc_id", "piece", "length").alias("key"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    num_pools = max(math.ceil(keyed.count() / pool_pieces), 1)
    # Only hot keys (heavily duplicated rows) are salted with their input position.
    hot_keys = find_hot_keys(keyed, ["key"], fan_out=100)
    salted_key = xxhash64("key", when(col("spread") > 1, col("serial")))
    pooled = hot_keys.with_pieces(keyed, "spread").select(
        "row", pmod(salted_key, num_pools).alias("pool")
    )
    pack = partial(best_fit, capacity=capacity, rule=rule, weights=weights)

    def pack_pool(pool: pa.Table) -> pa.Table:
        rows = pool["row"].combine_chunks()
        rows = rows.take(
            pc.sort_indices(rows, [("doc_id", "ascending"), ("piece", "ascending")])
        )
        local_ids, offsets = pack(rows.field("length").to_numpy())
        sequence_ids = local_ids * num_pools + pool["pool"][0].as_py()
        return pa.table({"row": rows, "sequence_id": sequence_ids, "offset": offsets})

    schema = pooled.selectExpr("row", "pool AS sequence_id", "pool AS offset").schema
    packed = pooled.groupBy("pool").applyInArrow(pack_pool, schema)
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence: binary ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def best_fit(
    lengths: np.ndarray,
    capacity: Capacity,
    rule: Rule,
    weights: tuple[float, float, float],
) -> tuple[np.ndarray, np.ndarray]:
    """Pack one pool using best-fit decreasing and return each piece's sequence ID and offset."""
    if len(lengths) and lengths.max() > capacity.longest_piece:
        raise ValueError(f"A piece of {lengths.max()} tokens fits no sequence")
    limits = np.array(capacity.vector)
    weight_vector = np.array(weights)
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    num_open = 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        demand = np.array([length, 1, length**2])
        candidates = np.flatnonzero(
            (remaining[:, :num_open] >= demand[:, None]).all(axis=0)
        )
        if len(candidates):
            residual = (remaining[:, candidates] - demand[:, None]) / limits[:, None]
            best_id = candidates[
                rule(residual, demand / limits, weight_vector).argmin()
            ]
        else:
            best_id, num_open = num_open, num_open + 1
        sequence_ids[i], offsets[i] = best_id, capacity.tokens - remaining[0, best_id]
        remaining[:, best_id] -= demand
    return sequence_ids, offsets
