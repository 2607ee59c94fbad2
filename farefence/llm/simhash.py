"""Detect near-duplicate documents using SimHash with deletion-variant signatures.

Fingerprints are split into ``k // 2 + 1`` segments, so any pair within Hamming distance ``k``
differs by at most one bit in some segment. Each segment is indexed under all its variants with one
bit replaced by a wildcard. An equi-join on the variants then finds every close pair, and candidates
are verified on the full fingerprints. These join keys are longer than the ``k + 1`` exact segments
of the standard pigeonhole scheme, so they produce far fewer false positives.

Only distinct fingerprints are indexed, so exact duplicates add no cost. Hot variants are subdivided
by the remaining fingerprint bits, which bounds bucket size without losing any pairs.
"""

import itertools
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh64_digest

from farefence.llm.clustering import find_connected_components
from farefence.llm.documents import document, join_document_results
from farefence.llm.tasks import apply_text_udf
from farefence.operators.relational import deduplicate
from farefence.operators.skew import broadcast_if_small, join_lookup
from farefence.session import get_shuffle_partitions
from farefence.sources.workspace import materialize, materialize_result

SEED = 42
SEGMENT_SKEW_THRESHOLD = 256

_BITS = 64
_MAX_SUPPORTED_DISTANCE = 3
_SUBDIVISIONS = 8


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash of a text's ASCII-lowercased word shingles as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, including duplicates.
    A text shorter than a shingle counts as one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = b"".join(
        map(xxh64_digest, map(b" ".join, shingles), itertools.repeat(SEED))
    )
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, _BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``document``, ``fingerprint``, ``component_id``
    (the group's smallest ``doc_id``), ``group_size`` in rows, and ``is_first``, which is true for
    the group's document with that id. Ties on id are broken by text hash.

    Null and empty texts share fingerprint 0 and are matched normally, and long texts are not
    truncated. Rows with a null id are also matched, but rank first only if no row in the group has
    an id. Empty input returns an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    simhash = apply_text_udf(
        spark, partial(fingerprint, shingle_words=shingle_words), "bigint"
    )

    def compute() -> DataFrame:
        doc_fingerprints = materialize(
            docs.select("doc_id", document(), simhash.alias("fingerprint"))
        )
        distinct_fingerprints = materialize(
            doc_fingerprints.select("fingerprint").distinct()
        )
        edges = find_similar_fingerprints(distinct_fingerprints, max_distance)
        components = find_connected_components(edges).toDF("fingerprint", "root")
        clustered = materialize(
            join_lookup(
                doc_fingerprints, components, ["fingerprint"], ["document"], "left"
            ).withColumn("root", coalesce("root", "fingerprint"))
        )
        groups = clustered.groupBy("root").agg(
            F.min("doc_id").alias("lowest_id"),
            F.min("document").alias("first"),
            count("*").alias("size"),
        )
        groups = materialize(groups.filter("size > 1"))
        return join_lookup(
            clustered, groups, ["root"], ["document"], "left"
        ).selectExpr(
            "doc_id",
            "document",
            "fingerprint",
            "coalesce(lowest_id, doc_id) AS component_id",
            "coalesce(size, 1) AS group_size",
            "coalesce(first = document, true) AS is_first",
        )

    return materialize_result(spark, compute)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``group_near_duplicates``, with all its columns."""
    duplicates = group_near_duplicates(docs, shingle_words, max_distance).filter(
        "group_size > 1"
    )
    doc_counts = materialize(
        duplicates.groupBy("document", "is_first").agg(count("*").alias("rows"))
    )
    joined = join_document_results(docs, doc_counts)
    retained = joined.filter("is_first IS NULL OR (is_first AND rows = 1)")
    if not doc_counts.filter("is_first AND rows > 1").isEmpty():
        exact_duplicates = joined.filter("is_first AND rows > 1")
        retained = retained.unionByName(
            deduplicate(exact_duplicates, ["document"], xxhash64(to_json("row")))
        )
    return retained.select("row.*")


def find_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    skew_threshold: int = SEGMENT_SKEW_THRESHOLD,
) -> DataFrame:
    """Find all pairs ``a``, ``b`` within ``max_distance`` among distinct, materialized fingerprints."""
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"The distance must be from 0 to {_MAX_SUPPORTED_DISTANCE} bits"
        )
    num_segments = max_distance // 2 + 1
    segment_bits = _BITS // num_segments
    halves = "shiftrightunsigned(fingerprint, 32)", "fingerprint & 4294967295"
    segment_exprs = (
        [("fingerprint", "0L")] if num_segments == 1 else [halves, halves[::-1]]
    )
    struct_exprs = (
        f"struct({i}Y, {value}, {rest})"
        for i, (value, rest) in enumerate(segment_exprs)
    )
    segments = fingerprints.selectExpr(
        "fingerprint",
        f"inline(array({', '.join(struct_exprs)})) AS (segment, value, rest)",
    )
    hot_segments = materialize(
        segments.groupBy("segment", "value")
        .count()
        .filter(col("count") > skew_threshold)
    )

    join_keys = ["segment", "wildcard", "variant"]
    # Repartition first: each row explodes into dozens, so the few input partitions would be slow.
    repartitioned = segments.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    index = _with_variants(repartitioned, segment_bits)
    if not hot_segments.isEmpty():
        hot_keys = _with_variants(hot_segments, segment_bits).select(
            *join_keys, lit(True).alias("crowded")
        )
        masks = when(
            col("crowded"), _subdivision_masks(_BITS - segment_bits, max_distance)
        )
        index = (
            index.join(
                broadcast_if_small(materialize(hot_keys.distinct())), join_keys, "left"
            )
            .withColumn("mask", explode(masks.otherwise(array(lit(0)))))
            .withColumn("rest", col("rest").bitwiseAND(col("mask")))
        )
        join_keys += ["mask", "rest"]

    # The wildcard bit is 0 on the left and 1 on the right, so equal segments match only once.
    left = index.filter("value = variant").select(
        *join_keys, col("fingerprint").alias("a")
    )
    right = index.filter("value <> variant OR wildcard < 0")
    return (
        left.join(
            right.select(*join_keys, col("fingerprint").alias("b")).hint("merge"),
            join_keys,
        )
        .filter(f"bit_count(a ^ b) <= {max_distance} AND (wildcard >= 0 OR a < b)")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _with_variants(segments: DataFrame, segment_bits: int) -> DataFrame:
    """Explode each segment into its original value (``wildcard`` -1) and one variant per cleared bit."""
    return segments.selectExpr(
        "*", f"explode(sequence(-1Y, {segment_bits - 1}Y)) AS wildcard"
    ).withColumn(
        "variant", expr("if(wildcard < 0, value, value & ~shiftleft(1L, wildcard))")
    )


def _subdivision_masks(num_bits: int, max_distance: int) -> Column:
    """Build masks that each clear ``max_distance`` of eight blocks, so one clears all differing bits."""
    block_bits = num_bits // _SUBDIVISIONS
    block_masks = [(2**block_bits - 1) << block_bits * i for i in range(_SUBDIVISIONS)]
    combinations = itertools.combinations(block_masks, max_distance)
    return array(
        *(
            lit(2**num_bits - 1 - sum(cleared)).cast("bigint")
            for cleared in combinations
        )
    )
