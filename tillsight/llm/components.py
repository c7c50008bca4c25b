"""Distributed connected components for graphs that need not fit on one machine.

Alternates the large-star and small-star steps of Kiveris et al. (2014). The number of iterations is
roughly logarithmic in the component size. The small-star step is generalized: each task contracts
a whole batch of edges at once, rather than only the edges of a single node.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import rebatch_by_group
from tillsight.llm.frames import store

EDGE_SCHEMA = "node long, parent long"
EDGE_BATCH_SIZE = 500_000


def find_connected_components(
    edges_df: DataFrame, links_at_a_time: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Return an edge from each node to its root, the smallest node in its component.

    Input edges must point from ``node`` to a smaller ``parent``. Roots get no output row. Edges are
    partitioned by their larger endpoint to avoid skew on the root of a large component.
    """
    while True:
        partitioned_df = edges_df.repartition("node").sortWithinPartitions(
            "node", "parent"
        )
        edges_df = store(
            partitioned_df.mapInArrow(
                partial(_contract_edges, links_at_a_time), EDGE_SCHEMA
            )
        )
        if _is_star_forest(edges_df):
            return edges_df
        grandparents_df = store(
            edges_df.groupBy(F.col("node").alias("middle")).agg(
                F.min("parent").alias("grandparent")
            )
        )
        edges_df = edges_df.join(
            grandparents_df, F.col("parent") == F.col("middle"), "left"
        ).select("node", F.coalesce("grandparent", "parent").alias("parent"))


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a star forest, linking each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots][has_parent]}
    )


def _contract_edges(
    limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_group(batches, "node", limit):
        yield to_star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    role_counts_df = endpoints_df.groupBy("end").agg(
        (F.sum("is_child") + F.max(1 - F.col("is_child"))).alias("roles")
    )
    return role_counts_df.filter(F.col("roles") > 1).isEmpty()
