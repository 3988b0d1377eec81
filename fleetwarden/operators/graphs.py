"""Shortest paths and connected components over edges with string columns `node` and `neighbor`.

Both algorithms iterate until convergence, so there is no limit on graph depth or size. On a long
chain, the number of iterations is logarithmic in the chain's length.
"""

from collections.abc import Iterator
from itertools import chain, cycle, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwarden.operators.bloom import bloom_predicate
from fleetwarden.operators.keyed import fits_broadcast, lookup_join, estimate_size_bytes
from fleetwarden.sources.scratch import materialize
from fleetwarden.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Approximate maximum number of edges that a task holds in memory at once.
MAX_EDGES_IN_MEMORY = 500_000
# Start using shortcut edges if the search has not converged after this many hops.
HOPS_BEFORE_SHORTCUTS = 16

_EDGE_BYTES = 8


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    pairs = edges.select(F.stack(F.lit(2), "node", "neighbor", "neighbor", "node"))
    return pairs.toDF("node", "neighbor")


def _expand_frontier(frontier: DataFrame, paths: DataFrame) -> DataFrame:
    """Follow paths from the frontier, adding `length` to `hops`. Other paths are not shuffled."""
    if not fits_broadcast(frontier):
        paths = paths.where(bloom_predicate(frontier, ["node"]))
    traversed = lookup_join(paths, frontier, ["node"], spread_by=["neighbor"])
    return traversed.selectExpr("neighbor as node", "hops + length as hops")


def _iter_shortcuts(paths: DataFrame) -> Iterator[DataFrame]:
    """Yield paths of length 1, 2, 4, ... from chain nodes, which have at most two such paths."""
    for _ in range(paths.count().bit_length()):
        endpoints = paths.distinct().groupBy("node", "length")
        endpoints = endpoints.agg(
            F.array(F.min("neighbor"), F.max("neighbor")).alias("ends"), F.count("*")
        )
        neighbor = F.explode(F.array_distinct("ends")).alias("neighbor")
        paths = materialize(
            endpoints.where(endpoints[3] <= 2).select("node", neighbor, "length"),
            "shortcuts",
        )
        if paths.isEmpty():
            return
        yield paths
        next_paths = paths.selectExpr("node as neighbor", "neighbor as end")
        doubled = lookup_join(
            paths, next_paths, ["neighbor"], spread_by=["node"]
        ).where("end != node")
        paths = doubled.selectExpr("node", "end as neighbor", "2 * length as length")


def shortest_hop_counts(
    seeds: DataFrame, edges: DataFrame, plain_hops: int = HOPS_BEFORE_SHORTCUTS
) -> DataFrame:
    """Return each `node` reachable from the seeds over directed edges, with its minimum `hops`.

    Each iteration joins the edges with only the nodes whose distance just improved. The edges are
    read once per iteration, so they should be materialized. A shortcut may overestimate a node's
    distance, which a later iteration corrects.
    """
    unit_paths = edges.select("node", "neighbor", F.lit(1).alias("length"))
    visited = frontier = materialize(
        seeds.select("node", F.lit(0).alias("hops")).distinct(), "hops"
    )
    for shortcuts in chain(
        repeat(None, plain_hops), cycle(_iter_shortcuts(unit_paths)), repeat(None)
    ):
        candidates = _expand_frontier(frontier, unit_paths)
        if shortcuts is not None:
            candidates = candidates.union(_expand_frontier(visited, shortcuts))
        merged = (
            visited.withColumn("before", F.col("hops"))
            .unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("hops").alias("hops"), F.min("before").alias("before"))
        )
        merged = materialize(merged, "hops")
        visited = merged.drop("before")
        frontier = merged.where(~F.col("hops").eqNullSafe(F.col("before"))).drop(
            "before"
        )
        if frontier.isEmpty():
            return visited


def _local_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node to its `root`, the smallest node in its component within these edges."""
    codes, nodes = pd.factorize(
        pd.concat([edges["node"], edges["neighbor"]]), sort=True
    )
    src, dst = np.split(codes, 2)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        low = np.minimum(root[src], root[dst])
        high = np.maximum(root[src], root[dst])
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    return pd.DataFrame({"node": nodes, "root": nodes[root]})


def _components_per_block(edges: DataFrame, edges_in_memory: int) -> DataFrame:
    """Partition edges by node and find the components of each block that fits in task memory."""

    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block: list[pd.DataFrame] = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= edges_in_memory:
                yield _local_components(pd.concat(block))
                block = []
        if block:
            yield _local_components(pd.concat(block))

    # Unlike a repartition, a rebalance splits the skewed partition of a high-degree node.
    fits_one_block = estimate_size_bytes(edges) <= _EDGE_BYTES * edges_in_memory
    partitioned = (
        edges.coalesce(1) if fits_one_block else edges.hint("rebalance", "node")
    )
    return partitioned.sortWithinPartitions("node").mapInPandas(
        label_partition, "node string, root string"
    )


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each `node` of an undirected graph with the smallest node in its `component`.

    A node whose edges span several blocks gets one root per block, and the next iteration connects
    only those roots. Node IDs should be hashes: in random order, even a long chain shrinks by a
    constant fraction per iteration, so the iteration count is logarithmic in the component size.
    """
    label_stack = []
    while not label_stack or not edges.isEmpty():
        block_roots = materialize(
            _components_per_block(symmetrize_edges(edges), edges_in_memory), "stars"
        )
        min_roots = block_roots.groupBy("node").agg(F.min("root").alias("component"))
        label_stack.append(min_roots)
        # This join has no hot keys because each node has at most one row per block.
        root_edges = (
            block_roots.join(min_roots, "node")
            .where(F.col("root") != F.col("component"))
            .select(F.col("root").alias("node"), F.col("component").alias("neighbor"))
        )
        edges = materialize(root_edges.distinct(), "edges")

    labels = label_stack.pop()
    while label_stack:
        final_labels = labels.toDF("component", "final")
        joined = lookup_join(
            label_stack.pop(), final_labels, ["component"], "left", spread_by=["node"]
        )
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels
