"""Graph algorithms on the market, with stocks as nodes and correlations as edges."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.signals import STRONG_CORRELATION
from tickwright.functions.times import HOUR
from tickwright.operators.buckets import period_changes
from tickwright.operators.pairs import PAIR_KEYS, align_pairs, correlations
from tickwright.plans.joins import lookup_join
from tickwright.plans.scratch import materialize

MIN_COMMON_HOURS = 20

# Hops per materialized pointer-jumping pass. Each pass reduces tree depth by this factor.
HOPS_PER_PASS = 4


def change_correlations(
    ticks: DataFrame, pairs: DataFrame, min_hours: int = MIN_COMMON_HOURS
) -> DataFrame:
    """Compute each pair's correlation of hourly price changes, dropping pairs where it is undefined."""
    aligned = align_pairs(pairs, period_changes(ticks, HOUR), "change")
    return correlations(aligned, list(PAIR_KEYS), min_hours).filter("r IS NOT NULL")


def correlation_groups(
    stocks: DataFrame, edges: DataFrame, threshold: float = STRONG_CORRELATION
) -> DataFrame:
    """Find the connected components formed by edges with `r` above the threshold.

    Each component is labelled with its smallest stock symbol. An isolated stock forms its own component.
    """
    labels = stocks.selectExpr("stock", "stock AS node")
    for roots in _build_spanning_forest(
        edges.filter(F.col("r") > threshold), F.struct(*PAIR_KEYS)
    ).merges:
        labels = labels.join(roots, "node", "left").selectExpr(
            "stock", "coalesce(root, node) AS node"
        )
    labels = materialize(labels)
    components = labels.groupBy("node").agg(
        F.min("stock").alias("group_stock"), F.count("*").alias("group_size")
    )
    return lookup_join(labels, components, ["node"]).drop("node")


def maximum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the maximum spanning forest by absolute `correlation`, breaking ties by ascending stock symbols."""
    priority = F.struct(
        (-F.abs("correlation")).alias("weakness"), *PAIR_KEYS, "correlation"
    )
    return (
        _build_spanning_forest(edges, priority).forest.select("link.*").drop("weakness")
    )


@dataclass(frozen=True)
class _SpanningForest:
    """The selected edges and the `node` to `root` mapping from each merge iteration."""

    forest: DataFrame
    merges: list[DataFrame]


def _build_spanning_forest(
    undirected_edges: DataFrame, priority: Column
) -> _SpanningForest:
    """Run Boruvka's algorithm: repeatedly select and contract each node's minimum edge by `priority`.

    Each iteration at least halves the number of nodes that still have edges, and edge selection uses
    partial aggregation, so neither long paths nor high-degree nodes slow it down. `priority` must be
    unique per edge.
    """
    both_directions = F.expr(
        "inline(array(struct(stock_a AS node, stock_b AS other), (stock_b node, stock_a other)))"
    )
    edges = materialize(
        undirected_edges.select(priority.alias("link"), both_directions)
    )
    forest_edges = [edges.select("link").limit(0)]
    merges = []
    while not edges.isEmpty():
        min_edges = materialize(
            edges.groupBy("node")
            .agg(F.min(F.struct("link", "other")).alias("best"))
            .select("node", "best.*")
        )
        roots = _find_roots(min_edges)
        forest_edges.append(min_edges.select("link"))
        merges.append(roots)
        contracted_graph = (
            edges.join(roots, "node")
            .join(roots.toDF("other", "other_root"), "other")
            .filter("root != other_root")
            .groupBy(F.col("root").alias("node"), F.col("other_root").alias("other"))
            .agg(F.min("link").alias("link"))
        )
        edges = materialize(contracted_graph)
    return _SpanningForest(reduce(DataFrame.union, forest_edges).distinct(), merges)


def _find_roots(min_edges: DataFrame) -> DataFrame:
    """Find the `root` of each `node` by pointer jumping, treating `other` as its parent.

    Each tree contains exactly one two-node cycle, whose smaller node is the root. An even number of
    hops maps both of those nodes to themselves, so the loop has converged once no pointer changes.
    """
    parents = min_edges.select("node", "other")
    pointers = parents.toDF("node", "root")
    changed = True
    while changed:
        paths = pointers
        next_hop = pointers.toDF("root", "next")
        for hop in range(1, HOPS_PER_PASS):
            paths = paths.join(next_hop, "root").withColumnsRenamed(
                {"root": f"hop_{hop}", "next": "root"}
            )
        updated = materialize(
            paths.selectExpr(
                "node", "root", f"root != hop_{HOPS_PER_PASS - 2} AS moved"
            )
        )
        pointers = updated.drop("moved")
        changed = not updated.filter("moved").isEmpty()
    resolved = pointers.join(parents.toDF("root", "partner"), "root")
    return resolved.selectExpr("node", "least(root, partner) AS root")
