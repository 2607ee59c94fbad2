"""Exact top-k search by inner product, with a ball tree per shard.

Vectors are hash-partitioned into shards and queries into blocks; a task searches one shard for one
block. Each query first searches a single shard. Its k-th score there becomes a lower bound for all
other shards, which use it to prune from the start and return only possible top-k candidates.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from farefence.llm.ball_tree import LEAF_VECTORS, NO_SCORE, Ball, Search
from farefence.llm.tasks import ship_library
from farefence.sources.workspace import materialize

# Maximum number of vector components per shard and per query block.
TILE_COMPONENTS = 2**20

# Below this squared norm, no inner product can overflow 64 bits.
_MAX_SQUARED_NORM = 9e18
_MATCH_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score bigint"


def quantize(embedding: str | Column, scale: float) -> Column:
    """Quantize each component x to ``floor(scale * x)``, so that scores are exact integers.

    The result is null if any component is null or not finite, or if the vector's norm is so large
    that its scores could overflow 64 bits.
    """
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return when(squared_norm < _MAX_SQUARED_NORM, transform(scaled, lambda x: floor(x)))


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Rows where either is null are dropped,
    and other columns are ignored. A query never matches its own id, and ties go to the smaller
    ``vec_id``. Shorter vectors are zero-padded. Neither vectors nor queries are deduplicated.
    If there are fewer than ``k`` candidates, all are returned, so empty input produces an
    empty result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = vectors.sparkSession
    ship_library(spark)
    vectors, num_vectors, vector_components = _materialize_vectors(vectors)
    queries, _, query_components = _materialize_vectors(queries)
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_vectors // (4 * LEAF_VECTORS)
    )
    num_shards = max(math.ceil(vector_components / tile_components), parallelism, 1)
    num_blocks = max(math.ceil(query_components / tile_components), 1)

    def assign_bucket(num_buckets: int, seed: int) -> Column:
        return pmod(F.hash("serial", lit(seed)), lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(shard, block, k)

    def search_shards(probes: DataFrame, num_blocks: int) -> DataFrame:
        tiled = vectors.withColumn("shard", assign_bucket(num_shards, 0)).withColumn(
            "block", explode_buckets(num_blocks)
        )
        probes = probes.withColumn("block", assign_bucket(num_blocks, 1))
        tiles = tiled.groupBy("shard", "block").cogroup(
            probes.groupBy("shard", "block")
        )
        return tiles.applyInArrow(search_tile, _MATCH_SCHEMA)

    initial_probes = queries.withColumns(
        {"shard": assign_bucket(num_shards, 0), "floor": lit(NO_SCORE)}
    )
    initial_matches = materialize(
        search_shards(initial_probes, math.ceil(num_blocks / num_shards))
    )
    lower_bounds = initial_matches.groupBy(col("query").alias("serial")).agg(
        when(F.count("*") == k, F.min("score")).alias("floor")
    )
    remaining_probes = (
        queries.join(lower_bounds, "serial", "left")
        .withColumn("floor", coalesce("floor", lit(NO_SCORE)))
        .withColumn("shard", explode_buckets(num_shards))
        .filter(col("shard") != assign_bucket(num_shards, 0))
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return (
        initial_matches.unionByName(search_shards(remaining_probes, num_blocks))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def _materialize_vectors(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid rows with a unique ``serial``, the row count and padded component count."""
    valid_df = materialize(
        df.selectExpr(
            "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
        )
        .filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .withColumn("serial", monotonically_increasing_id())
    )
    count, dimension = valid_df.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)"
    ).first()
    return valid_df, count, count * dimension


def _search_tile(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    query_indices = match_ids = scores = np.zeros(0, np.int64)
    if len(shard) and len(block):
        matrix = _to_padded_matrix(
            pa.concat_arrays([*shard["vector"].chunks, *block["vector"].chunks])
        )
        tree = Ball.around(shard["vec_id"].to_numpy(), matrix[: len(shard)])
        lower_bounds = block["floor"].to_numpy()
        search = Search(
            block["vec_id"].to_numpy(), matrix[len(shard) :], k, lower_bounds
        )
        query_indices, match_ids, scores = search.run(tree)
    queries = block.select(["serial", "vec_id"]).take(query_indices)
    return pa.table(
        [*queries.columns, match_ids, scores], ["query", "query_id", "vec_id", "score"]
    )


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
