"""Candidate pruning for hot MinHash buckets, without pairwise comparisons.

Documents just below the similarity threshold, such as pages generated from one template, collide in
the same buckets but never merge, which would require an all-pairs comparison. A node's shingle is
*shared* if it also occurs in a node of another component, and *exclusive* otherwise. For two nodes
in different components, the intersection contains at most one node's shared shingles, and the union
contains that node's full set plus the other's exclusive shingles. This gives an upper bound on
Jaccard similarity from counts alone, so pruning never loses an edge.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwarden.llm.batches import Columns, map_batches
from fleetwarden.llm.words import to_raw_bytes
from fleetwarden.operators.bloom import bloom_predicate
from fleetwarden.operators.keyed import lookup_join
from fleetwarden.sources.scratch import materialize


def _unpack_shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        data, offsets = to_raw_bytes(batch["shingles"])
        shingles = pa.ListArray.from_arrays(offsets // 8, data.view(np.int64))
        yield [batch["node"], batch["component"], shingles]


def _count_shingles(nodes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count each node's shared (`n_shared`) and exclusive (`n_own`) shingles within `nodes`."""
    shingle_sets = (
        profiles.select("node", "shingles")
        .filter(bloom_predicate(nodes, ["node"]))
        .join(nodes, "node")
    )
    shingle_sets = map_batches(
        shingle_sets,
        _unpack_shingle_sets,
        "node string, component string, shingles array<long>",
    )
    node_shingles = materialize(shingle_sets, "crowded-sets").select(
        "node",
        F.xxhash64("component").alias("owner"),
        F.explode("shingles").alias("shingle"),
    )
    shingles = node_shingles.groupBy("shingle").agg(
        (F.min("owner") != F.max("owner")).alias("is_shared")
    )
    shared_shingles = materialize(shingles.filter("is_shared"), "shared-shingles")
    flagged = lookup_join(
        node_shingles, shared_shingles, ["shingle"], "left", spread_by=["node"]
    )
    return flagged.groupBy("node").agg(
        F.count("is_shared").alias("n_shared"),
        F.count_if(F.isnull("is_shared")).alias("n_own"),
    )


def prune_hot_buckets(
    memberships: DataFrame,
    hot_buckets: DataFrame,
    profiles: DataFrame,
    threshold_percent: int,
) -> DataFrame:
    """Drop bucket memberships (`node`, `component`, `bucket`) that cannot produce a new edge.

    A node is removed from a hot bucket if its similarity cannot reach `threshold_percent` with any
    node of another component in that bucket. The cost scales with the number of shingles in those
    nodes rather than the number of node pairs.
    """
    hot_buckets = hot_buckets.select("bucket")
    hot_memberships, other_memberships = (
        lookup_join(memberships, hot_buckets, ["bucket"], how, spread_by=["node"])
        for how in ("left_semi", "left_anti")
    )
    nodes = materialize(
        hot_memberships.select("node", "component").distinct(), "crowded-nodes"
    )
    shingle_counts = materialize(_count_shingles(nodes, profiles), "shingle-counts")
    with_counts = hot_memberships.join(shingle_counts, "node")
    min_exclusive = with_counts.groupBy("bucket").agg(F.min("n_own").alias("least_own"))
    with_counts = lookup_join(
        with_counts,
        materialize(min_exclusive, "least-own"),
        ["bucket"],
        spread_by=["node"],
    )
    min_union_size = F.col("n_shared") + F.col("n_own") + F.col("least_own")
    candidates = with_counts.filter(
        100 * F.col("n_shared") >= threshold_percent * min_union_size
    )
    return materialize(
        other_memberships.unionByName(candidates.select(*memberships.columns)), "seats"
    )
