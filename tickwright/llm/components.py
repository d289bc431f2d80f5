"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.steps import drop_scratch_tables, settle
from tickwright.plans.joins import lookup_join
from tickwright.plans.scratch import ScratchTable

# Each task contracts this many edges at a time into stars, which avoids most iterations and most of the shuffle.
MAX_BUFFERED_EDGES = 2**20


def connected_components(
    links: DataFrame, edges_at_once: int = MAX_BUFFERED_EDGES
) -> DataFrame:
    """Return `node` and `root` (the smallest node in its component) for every linked non-root node.

    `links` holds each edge's endpoints in integer columns `a` and `b`. No step collects an adjacency list.
    Instead, the minimum neighbour is computed with map-side aggregation and joined back with hot keys salted.
    The number of iterations is logarithmic in the size of the largest component.
    """

    def contract_edges(edges: DataFrame) -> ScratchTable:
        return settle(
            edges.mapInArrow(
                lambda batches: _contract_partition(batches, edges_at_once),
                "node long, root long",
            )
        )

    oriented_edges = links.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = contract_edges(oriented_edges.distinct())
    while not _is_star_forest(edges.rows):
        for star_step in (_large_star, _small_star):
            min_neighbours = settle(
                edges.rows.groupBy(F.col("node").alias("end")).agg(
                    F.min("root").alias("least")
                )
            )
            previous_edges, edges = edges, contract_edges(
                star_step(edges.rows, min_neighbours).distinct()
            )
            drop_scratch_tables(previous_edges, min_neighbours)
    return edges.rows


def _large_star(edges: DataFrame, least: ScratchTable) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour."""
    joined = lookup_join(edges.withColumnRenamed("root", "end"), least, ["end"], "left")
    return joined.select("node", F.coalesce("least", "end").alias("root"))


def _small_star(edges: DataFrame, least: ScratchTable) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges.withColumnRenamed("node", "end"), least, ["end"])
    return joined.selectExpr("if(root = least, `end`, root) AS node", "least AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or has exactly one edge, which points to a root."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, upper)")
    return (
        not endpoints.groupBy("node")
        .agg(F.expr("any(upper) AND count(*) > 1 AS open"))
        .filter("open")
        .count()
    )


def _contract_partition(
    batches: Iterable[pa.RecordBatch], edges_at_once: int
) -> Iterator[pa.RecordBatch]:
    buffer = np.empty((0, 2), np.int64)
    for batch in batches:
        buffer = np.concatenate([buffer, np.column_stack(batch.columns)])
        while len(buffer) >= edges_at_once:
            yield _to_star_edges(buffer[:edges_at_once])
            buffer = buffer[edges_at_once:]
    yield _to_star_edges(buffer)


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return a direct edge from each non-root node to the smallest node in its component of `edges`."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    roots = nodes[parent]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )
