"""Connected components of a graph.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The number of iterations is logarithmic in the length of a chain,
and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, least

from farefence.operators.skew import (
    NO_HOT_KEYS,
    SaltSpec,
    find_hot_keys,
    max_group_rows,
    with_group_totals,
)
from farefence.sources.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``a``-``b`` to its ``root``, the minimum node in its component."""
    edges = materialize(
        input_edges.filter("a <> b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS neighbour"
        )
    )
    check_skew = edges.count() > max_group_rows(input_edges.sparkSession)
    while not _is_star_forest(edges):
        rewired = _rewire_higher_neighbours(edges, check_skew)
        edges = materialize(_rewire_lower_neighbours(rewired, check_skew))
    endpoints = explode(array("node", "neighbour"))
    return edges.select(
        endpoints.alias("node"), col("neighbour").alias("root")
    ).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.selectExpr("neighbour AS node", "node AS neighbour"))


def _with_min_neighbour(edges: DataFrame, check_skew: bool) -> DataFrame:
    """Add ``lowest``, the minimum of each edge's node and all of that node's neighbours."""
    hot_nodes = NO_HOT_KEYS
    if check_skew:
        edges = materialize(edges)
        hot_nodes = find_hot_keys(edges, ["node"])
    aggregates = {"lowest": F.min("neighbour")}
    edges = with_group_totals(
        edges, ["node"], aggregates, SaltSpec(hot_nodes, ["neighbour"])
    )
    return edges.withColumn("lowest", least("lowest", "node"))


def _rewire_higher_neighbours(edges: DataFrame, check_skew: bool) -> DataFrame:
    higher_neighbours = _with_min_neighbour(
        _symmetrize_edges(edges), check_skew
    ).filter("neighbour > node")
    return higher_neighbours.selectExpr(
        "neighbour AS node", "lowest AS neighbour"
    ).distinct()


def _rewire_lower_neighbours(edges: DataFrame, check_skew: bool) -> DataFrame:
    return (
        _with_min_neighbour(edges, check_skew)
        .selectExpr("explode(array(node, neighbour)) AS node", "lowest AS neighbour")
        .filter("node <> neighbour")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    nodes = _symmetrize_edges(edges).groupBy("node")
    degrees = nodes.agg(count("*").alias("degree"), F.min("neighbour").alias("lowest"))
    return degrees.filter("lowest < node AND degree > 1").isEmpty()
