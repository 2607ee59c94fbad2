"""Connected components of the duplicate graph, with local contraction before the first shuffle.

Each task contracts an arbitrary, size-bounded chunk of edges into star graphs. This collapses
the dense clusters and chains formed by near-duplicates, so the distributed algorithm only has to
merge components that span multiple tasks.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farefence.llm.tasks import Batches, chunk_by_size, ship_library
from farefence.operators.components import connected_components
from farefence.operators.skew import max_group_rows
from farefence.sources.workspace import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized table mapping each ``node`` to its component's minimum, ``root``.

    ``edges`` has endpoint columns ``a`` and ``b``. Nodes are 64-bit integers, or structs of them.
    """
    ship_library(edges.sparkSession)
    materialized = materialize(edges.select("a", "b"))
    chunk_size = max_group_rows(edges.sparkSession)

    def contract_edges(batches: Batches) -> Batches:
        for chunk in chunk_by_size(batches, len, chunk_size):
            yield _link_to_roots(
                pa.concat_arrays([batch[col] for col in "ab" for batch in chunk])
            )

    num_partitions = max(math.ceil(materialized.count() / chunk_size), 1)
    star_edges = materialized.coalesce(num_partitions).mapInArrow(
        contract_edges, materialized.schema
    )
    return materialize(connected_components(star_edges))


def _link_to_roots(endpoints: pa.Array) -> pa.RecordBatch:
    """Link each node to its component's minimum. ``endpoints`` holds all ``a``, then all ``b``."""
    table = pa.table({"node": endpoints})
    while any(map(pa.types.is_struct, table.schema.types)):
        table = table.flatten()
    rows = np.column_stack(table.columns)
    _, first_indices, ranks = np.unique(
        rows, axis=0, return_index=True, return_inverse=True
    )
    a, b = ranks.reshape(2, -1)
    root = np.arange(len(first_indices))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch(
        {"a": endpoints.take(first_indices), "b": endpoints.take(first_indices[root])}
    )
