"""Verify paragraphs that share an LSH bucket and cluster them by connected components.

Candidate pairs are never expanded into rows. Each bucket's paragraphs are compared in tiles of
bounded size, which compute exact Jaccard similarities and emit only the edges needed to connect
similar paragraphs.

An oversized bucket is first split into blocks, with one tile per block. Because each band splits a
group of near-duplicates differently, this first pass already connects most of the group. The
second pass compares a paragraph with all other blocks only if it is still outside the bucket's
largest cluster and has enough shared shingles to reach the threshold.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from farefence.llm.clustering import find_connected_components
from farefence.llm.minhash import group_similar_sets
from farefence.llm.tasks import map_batches
from farefence.operators.skew import join_lookup
from farefence.sources.workspace import materialize

BLOCK_PARAGRAPHS = 512

# A paragraph occupies one block slot per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 1000


def cluster_paragraphs(
    members: DataFrame,
    paragraphs: DataFrame,
    threshold: float,
    block_paragraphs: int = BLOCK_PARAGRAPHS,
) -> DataFrame:
    """Map each matched paragraph's ``node`` to ``root``, the smallest node in its cluster.

    Both inputs must be materialized. ``members`` has one row per ``band`` and ``digest``.
    ``paragraphs`` has one row per candidate ``digest``, with ``node`` and distinct ``shingles``.
    """
    slots = ceil(size("shingles") / _SHINGLES_PER_SLOT).alias("places")
    members = materialize(members.join(paragraphs.select("digest", slots), "digest"))
    # Deduplicate buckets, since different bands often produce the same set of paragraphs.
    buckets = materialize(
        members.groupBy("band")
        .agg(
            bit_xor("digest").alias("content"),
            _block_count(F.sum("places"), block_paragraphs),
        )
        .groupBy("content", "blocks")
        .agg(F.min("band").alias("band"))
    )
    bucketed = join_lookup(members, buckets, ["band"], ["digest"])
    tiles = bucketed.select(
        "digest", struct("band", _assign_block("blocks")).alias("tile")
    )
    clusters = find_connected_components(
        _verify_candidates(tiles.join(paragraphs, "digest"), threshold)
    )
    if buckets.filter("blocks > 1").isEmpty():
        return clusters

    large_bucket_members = bucketed.filter("blocks > 1").drop("blocks")
    labeled = materialize(
        paragraphs.join(large_bucket_members, "digest", "left_semi")
        .join(clusters, "node", "left")
        .select("digest", coalesce("root", "node").alias("node"), "shingles")
    )
    candidates = materialize(
        _prune_candidates(large_bucket_members, labeled, threshold)
    )
    tiles = _tiles_across_blocks(candidates, block_paragraphs)
    new_edges = materialize(
        _verify_candidates(tiles.join(labeled, "digest"), threshold).filter("a <> b")
    )
    if new_edges.isEmpty():
        return clusters
    return find_connected_components(clusters.toDF("a", "b").unionByName(new_edges))


def _block_count(slots: Column, block_paragraphs: int) -> Column:
    return ceil(slots / block_paragraphs).alias("blocks")


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("digest", "band"), num_blocks_col)


def _prune_candidates(
    members: DataFrame, paragraphs: DataFrame, threshold: float
) -> DataFrame:
    """Drop members with too many unshared shingles to reach the Jaccard threshold.

    The upper bound assumes a match that contains all of the member's shared shingles and is the
    shortest paragraph in the bucket.
    """
    unshared_counts = (
        paragraphs.select("digest", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("digest").alias("digest"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("digest")
        .count()
    )
    sizes = paragraphs.join(unshared_counts, "digest", "left").selectExpr(
        "digest",
        "node",
        "size(shingles) AS size",
        "size(shingles) - coalesce(count, 0) AS shared",
    )
    members = materialize(
        members.join(sizes.filter(expr("shared / size") >= threshold), "digest")
    )
    min_sizes = materialize(
        members.groupBy("band").agg(F.min("size").alias("shortest"))
    )
    upper_bound = expr("shared / (size + greatest(shortest - shared, 0))")
    return join_lookup(members, min_sizes, ["band"], ["digest"]).filter(
        upper_bound >= threshold
    )


def _tiles_across_blocks(members: DataFrame, block_paragraphs: int) -> DataFrame:
    """Build tiles pairing each member outside a bucket's largest cluster with all other members.

    Blocks outside the largest cluster (``outer``) are numbered before those inside it (``inner``).
    """
    largest_cluster_slots = F.max("places")
    buckets = materialize(
        members.groupBy("band", "node")
        .agg(F.sum("places").alias("places"))
        .groupBy("band")
        .agg(
            F.max(struct("places", "node"))["node"].alias("largest"),
            _block_count(largest_cluster_slots, block_paragraphs).alias("inner"),
            _block_count(
                F.sum("places") - largest_cluster_slots, block_paragraphs
            ).alias("outer"),
        )
        .filter("outer > 0")
    )
    is_outer = col("node") != col("largest")
    num_outer = col("outer")
    block = when(is_outer, _assign_block("outer")).otherwise(
        num_outer + _assign_block("inner")
    )
    num_tiles = when(is_outer, num_outer + col("inner")).otherwise(num_outer)
    return (
        join_lookup(members, buckets, ["band"], ["digest"])
        .withColumns(
            {"block": block, "other": explode(sequence(lit(0), num_tiles - 1))}
        )
        .selectExpr(
            "digest",
            "struct(band, least(block, other), greatest(block, other)) AS tile",
        )
    )


def _verify_candidates(tiled: DataFrame, threshold: float) -> DataFrame:
    """Return edges (``a``, ``b``) connecting the nodes of similar paragraphs in each ``tile``."""

    def build_edges(batch: pa.RecordBatch) -> list[pa.Array]:
        members = batch["members"].flatten()
        sizes = members.field("shingles").value_lengths().to_numpy()
        shingles = members.field("shingles").flatten().to_numpy()
        offsets = np.append(0, np.cumsum(sizes))
        tile_bounds = np.append(0, np.cumsum(batch["members"].value_lengths()))
        roots = np.concatenate(
            [
                a
                + group_similar_sets(
                    shingles[offsets[a] : offsets[b]], sizes[a:b], threshold
                )
                for a, b in zip(tile_bounds, tile_bounds[1:], strict=False)
            ]
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return [
            members.field("node").take(indices)
            for indices in (non_roots, roots[non_roots])
        ]

    node_type = tiled.schema["node"].dataType.simpleString()
    tiles = tiled.groupBy("tile").agg(
        collect_list(struct("node", "shingles")).alias("members")
    )
    return map_batches(
        tiles.select("members"), build_edges, f"a {node_type}, b {node_type}"
    )
