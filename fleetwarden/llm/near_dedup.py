"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

Texts with identical shingle sets form one *node*. Nodes with a matching band share a *bucket* and
are candidates. Candidate pairs are never enumerated, as a bucket may hold a third of the corpus:

1. Candidates that are likely to match are partitioned into *blocks* of bounded size, and connected
   components are computed within each block. A block's own nodes are its *residents*.
2. If a bucket still spans several components and blocks, one representative of each smaller
   component *probes* a block of the largest. This merges a large cluster's blocks at linear cost.
3. Every node still outside a bucket's largest component probes every block of that bucket.

Before steps 2 and 3, hot buckets are pruned of nodes that provably have no remaining match in them,
and the comparisons between a block and its probes are split into tiles. In the end, any two nodes
in a bucket have been compared, are transitively connected, or cannot be near-duplicates.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwarden.llm.batches import Columns, map_batches, map_texts, iter_rows
from fleetwarden.llm.crowded_buckets import prune_hot_buckets
from fleetwarden.llm.minhash import PROFILE_SCHEMA, SIGNATURE_SCHEMA, SimilarityConfig
from fleetwarden.llm.tables import document_key
from fleetwarden.llm.words import counts_to_offsets
from fleetwarden.operators.bloom import bloom_predicate
from fleetwarden.operators.graphs import connected_components
from fleetwarden.operators.keyed import latest_per_key, lookup_join
from fleetwarden.sources.scratch import materialize

# Approximate maximum number of shingles per block. Each node counts as at least _MIN_WEIGHT.
BLOCK_SHINGLES = 1_000_000
_MIN_WEIGHT = 1000
# Counting shingles is cheaper than probing once a bucket's probes exceed this fraction of a block.
_HOT_BUCKET_FRACTION = 0.5
# A tile holds about this fraction of a full block's residents, and the same number of probes.
_TILE_FRACTION = 0.25
# Small enough for a batch's shingles to stay in the CPU cache across all permutations.
_BATCH_BYTES = 1 << 19


class _Member(NamedTuple):
    block: int
    visiting: bool
    component: str
    shingles: np.ndarray
    bands: np.ndarray
    sketch: np.ndarray


class _Block:
    """In-memory index of a block's residents that tracks components of residents and probes."""

    def __init__(self, residents: list[_Member], similarity: SimilarityConfig):
        self.similarity = similarity
        self.bands = np.stack([member.bands for member in residents])
        self.sketches = np.stack([member.sketch for member in residents])
        self.sizes = np.array([len(member.shingles) for member in residents])
        all_shingles = np.concatenate([member.shingles for member in residents])
        self.vocabulary, codes = np.unique(all_shingles, return_inverse=True)
        self.sets = np.split(codes, np.cumsum(self.sizes)[:-1])
        self.names = [member.component for member in residents]
        # Map each known component to a connected resident, and each resident to its root.
        self.anchors = {name: index for index, name in enumerate(self.names)}
        self.roots = np.array([self.anchors[name] for name in self.names])

    def link(self, member: _Member, among: int | None = None) -> None:
        """Merge the member's component with every component containing a near-duplicate of it."""
        anchor = self.anchors.get(member.component)
        unconnected = np.flatnonzero(
            self.roots[:among] != (-1 if anchor is None else self.roots[anchor])
        )
        candidates = unconnected[(self.bands[unconnected] == member.bands).any(axis=1)]
        estimates = self.similarity.estimate(member.sketch, self.sketches[candidates])
        n_likely = np.count_nonzero(estimates >= self.similarity.least_estimate)
        queue = candidates[np.argsort(-estimates)[:n_likely]]
        batch_size = 1
        # The top candidate almost always matches, so the rest of its component can be skipped.
        while len(queue):
            confirmed = self._confirm(member.shingles, queue[:batch_size])
            queue = queue[batch_size:]
            batch_size = batch_size * 4
            if len(confirmed):
                root = self.roots[
                    self.anchors.setdefault(member.component, confirmed[0])
                ]
                self.roots[np.isin(self.roots, self.roots[confirmed])] = root
                queue = queue[self.roots[queue] != root]

    def _confirm(self, shingles: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        codes = np.searchsorted(self.vocabulary[:-1], shingles)
        is_shared = np.zeros(len(self.vocabulary), bool)
        is_shared[codes[self.vocabulary[codes] == shingles]] = True
        sizes = self.sizes[candidates]
        hits = is_shared[np.concatenate([self.sets[index] for index in candidates])]
        n_shared = np.add.reduceat(hits, counts_to_offsets(sizes)[:-1], dtype=np.int64)
        return candidates[
            100 * n_shared
            >= self.similarity.percent * (sizes + len(shingles) - n_shared)
        ]

    def merges(self) -> list[tuple[str, str]]:
        """Return a (component, root) pair for each component that was merged into another."""
        pairs = (
            (name, self.names[self.roots[anchor]])
            for name, anchor in self.anchors.items()
        )
        return [(name, root) for name, root in pairs if name != root]


def _merge_block(
    members: Iterable[_Member], similarity: SimilarityConfig, among_residents: bool
) -> list[tuple[str, str]]:
    groups = (group for _, group in groupby(members, attrgetter("visiting")))
    residents = list(next(groups))
    if residents[0].visiting:
        return []
    block = _Block(residents, similarity)
    for index in range(1, len(residents)) if among_residents else ():
        block.link(residents[index], among=index)
    for probe in chain.from_iterable(groups):
        block.link(probe)
    return block.merges()


def _find_merge_edges(
    members: DataFrame, similarity: SimilarityConfig, among_residents: bool
) -> DataFrame:
    """Find edges between components. A task loads one block at a time and streams its probes."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            _Member(*row[:3], *(np.frombuffer(values, np.uint64) for values in row[3:]))
            for row in iter_rows(batches)
        )
        for _, block in groupby(rows, attrgetter("block")):
            if edges := _merge_block(block, similarity, among_residents):
                yield list(zip(*edges))

    # A block's tiles have consecutive ids, which spreads them across partitions.
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.pmod("block", F.lit(n_partitions)).cast("int")
    partitioned = members.select(*_Member._fields).repartitionById(
        n_partitions, partition_id
    )
    ordered = partitioned.sortWithinPartitions("block", "visiting", "component")
    return map_batches(ordered, merge_partition, "node string, neighbor string")


def _find_candidates(signatures: DataFrame, block_shingles: int) -> DataFrame:
    """Return each `node` with shared `buckets`, plus one `doc`, its minimum id and its `block`."""
    exploded = signatures.withColumn("bucket", F.explode("bands"))
    node_hash = F.xxhash64("node")
    hash_ranges = exploded.groupBy("bucket").agg(
        F.min(node_hash).alias("family"), F.max(node_hash).alias("last")
    )
    shared_buckets = materialize(
        hash_ranges.filter("family != last").drop("last"), "shared-buckets"
    )
    # Exact duplicates collapse to a single row here, however many there are.
    prefiltered = exploded.filter(bloom_predicate(shared_buckets, ["bucket"])).groupBy(
        "node", "n_shingles", "bucket"
    )
    prefiltered = prefiltered.agg(
        F.min("doc").alias("doc"), F.min("doc.doc_id").alias("least_id")
    )
    nodes = lookup_join(
        prefiltered, shared_buckets, ["bucket"], spread_by=["node"]
    ).groupBy("node")
    nodes = nodes.agg(
        F.min("doc").alias("doc"),
        F.min("least_id").alias("least_id"),
        F.min("family").alias("family"),
        F.greatest(F.max("n_shingles"), F.lit(_MIN_WEIGHT)).alias("weight"),
        F.collect_set("bucket").alias("buckets"),
    )
    nodes = materialize(nodes, "candidates")
    n_blocks = F.ceil(F.sum("weight") / block_shingles).alias("n_blocks")
    large_families = materialize(
        nodes.groupBy("family").agg(n_blocks).filter("n_blocks > 1"), "families"
    )
    joined = lookup_join(nodes, large_families, ["family"], "left", spread_by=["node"])
    block = F.xxhash64("family", F.pmod(node_hash, F.col("n_blocks")))
    return joined.select("node", "doc", "least_id", "buckets", block.alias("block"))


def _build_profiles(
    keyed_docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build each candidate's shingle set, bands and sketch.

    A Bloom filter drops most non-candidate texts during the scan.
    """
    candidate_keys = candidates.select("doc", "node", "block")
    texts = latest_per_key(
        keyed_docs.filter(bloom_predicate(candidate_keys, ["doc"])), ["doc"], "doc"
    ).join(candidate_keys, "doc")
    profiles = map_texts(
        texts,
        similarity.profiles,
        PROFILE_SCHEMA,
        ["node", "block"],
        "text",
        _BATCH_BYTES,
    )
    return materialize(profiles, "profiles")


def _find_unresolved_buckets(seats: DataFrame) -> DataFrame:
    """Return each `bucket` that spans multiple components and blocks.

    `main` is its largest component. `n_scouts` counts the others, and `n_strays` their total nodes.
    """
    component_stats = seats.groupBy("bucket", "component").agg(
        F.count("*").alias("n"),
        F.min("block").alias("block"),
        F.max("block").alias("last_block"),
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.max(F.struct("n", "component", "block")).alias("main"),
        (F.count("*") - 1).alias("n_scouts"),
        (F.sum("n") - F.max("n")).alias("n_strays"),
        ((F.count("*") > 1) & (F.min("block") != F.max("last_block"))).alias(
            "unsettled"
        ),
    )
    return materialize(
        buckets.filter("unsettled").drop("unsettled"), "unsettled-buckets"
    )


def _filter_outside_main_component(seats: DataFrame, unsettled: DataFrame) -> DataFrame:
    joined = lookup_join(seats, unsettled, ["bucket"], spread_by=["node"])
    return joined.filter("component != main.component")


def _plan_representative_probes(seats: DataFrame, unsettled: DataFrame) -> DataFrame:
    by_component = _filter_outside_main_component(seats, unsettled).groupBy(
        "bucket", "component", "main"
    )
    return by_component.agg(F.min("node").alias("node")).select("node", "main.block")


def _plan_remaining_probes(seats: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Pair each node outside a bucket's main component with the bucket's other blocks.

    A cluster's buckets mostly span the same blocks, so probes are deduplicated by that set of
    blocks, which `route` identifies.
    """
    blocks = seats.select("bucket", "block").distinct().join(unsettled, "bucket")
    block_set_hash = F.bit_xor("block").over(Window.partitionBy("bucket"))
    blocks = materialize(blocks.withColumn("route", block_set_hash), "bucket-blocks")
    outside_main = _filter_outside_main_component(
        seats, blocks.drop("block").distinct()
    )
    probe_nodes = outside_main.selectExpr(
        "node", "block as own_block", "route"
    ).distinct()
    target_blocks = blocks.select("route", "block").distinct()
    probes = lookup_join(probe_nodes, target_blocks, ["route"], spread_by=["node"])
    return probes.filter("block != own_block").select("node", "block")


def _build_comparison_tiles(
    probes: DataFrame, members: DataFrame, block_nodes: int
) -> DataFrame:
    """Return the probes and residents of each probed `block`, with their components.

    Both sides are split into groups, and each pair of groups is a *tile* with its own block id.
    """
    probes = materialize(probes.distinct(), "visits")
    tile_nodes = max(block_nodes * _TILE_FRACTION, 1)
    residents = members.select("node", "block").join(
        probes.select("block").distinct(), "block"
    )
    nodes = probes.withColumn("visiting", F.lit(True)).unionByName(
        residents.withColumn("visiting", F.lit(False))
    )
    is_probe = F.col("visiting")
    n_cols = F.col("across")
    n_rows = F.col("down")
    grids = nodes.groupBy("block").agg(
        F.ceil(F.count_if(is_probe) / tile_nodes).alias("across"),
        F.ceil(F.count_if(~is_probe) / tile_nodes).alias("down"),
    )
    group_id = F.pmod(F.hash("node"), F.when(is_probe, n_cols).otherwise(n_rows))
    row_range = (group_id * n_cols, (group_id + 1) * n_cols - 1)
    col_range = (group_id, n_cols * n_rows - 1, n_cols)
    tiles = F.explode(
        F.when(is_probe, F.sequence(*col_range)).otherwise(F.sequence(*row_range))
    )
    nodes = lookup_join(
        nodes, materialize(grids, "tiles"), ["block"], spread_by=["node"]
    )
    tile_block_id = (F.shiftright("block", 1) + F.col("tile")).alias("block")
    nodes = nodes.withColumn("tile", tiles).select("node", tile_block_id, "visiting")
    return materialize(
        nodes.join(members.select("node", "component"), "node"), "present"
    )


def _merged_by(
    present: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare probes with their blocks and return the mapping from `component` to `merged`."""
    present = present.join(
        profiles.drop("block").filter(bloom_predicate(present, ["node"])), "node"
    )
    edges = materialize(
        _find_merge_edges(present, similarity, among_residents=False), "merges"
    )
    component_mapping = (
        edges if edges.isEmpty() else materialize(connected_components(edges), "merged")
    )
    return component_mapping.toDF("component", "merged")


def _relabel_components(rows: DataFrame, component_mapping: DataFrame) -> DataFrame:
    joined = lookup_join(
        rows, component_mapping, ["component"], "left", spread_by=["node"]
    )
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _merge_across_blocks(
    members: DataFrame,
    profiles: DataFrame,
    similarity: SimilarityConfig,
    block_nodes: int,
) -> DataFrame:
    """Merge components across blocks and return the members with their final components."""
    bucket_members = members.select(
        "node", "block", "component", F.explode("buckets").alias("bucket")
    )
    for plan_probes, probe_count_col in (_plan_representative_probes, "n_scouts"), (
        _plan_remaining_probes,
        "n_strays",
    ):
        bucket_members = materialize(bucket_members, "seats")
        unresolved = _find_unresolved_buckets(bucket_members)
        hot_buckets = unresolved.filter(
            F.col(probe_count_col) > block_nodes * _HOT_BUCKET_FRACTION
        )
        if not hot_buckets.isEmpty():
            bucket_members = prune_hot_buckets(
                bucket_members, hot_buckets, profiles, similarity.percent
            )
            unresolved = _find_unresolved_buckets(bucket_members)
        if unresolved.isEmpty():
            break
        probes = plan_probes(bucket_members, unresolved.select("bucket", "main"))
        mapping = _merged_by(
            _build_comparison_tiles(probes, members, block_nodes), profiles, similarity
        )
        members = _relabel_components(members, mapping)
        bucket_members = _relabel_components(bucket_members, mapping)
    return members


def _assign_component_ids(signatures: DataFrame, members: DataFrame) -> DataFrame:
    """Return the `component_id` of each `node` with multiple rows or possible near-duplicates."""
    min_ids = members.groupBy("component").agg(F.min("least_id").alias("doc_id"))
    joined = lookup_join(members, min_ids, ["component"], spread_by=["node"])
    candidate_ids = signatures.select("node", "doc.doc_id").unionByName(
        joined.select("node", "doc_id")
    )
    nodes = candidate_ids.groupBy("node").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("n")
    )
    return materialize(nodes.filter("n > 1").drop("n"), "groups")


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and the document key `doc` per row.

    Two documents are linked if the similarity of their shingle sets is at or above the threshold.
    `component_id` is the smallest id in the connected component, and that document is `kept`.
    Every link is verified on the full sets, and `block_shingles` does not affect the result.

    A text shorter than one shingle gets a single shingle of all its words. A text that is null or
    has no words gets an empty set and no links. Rows that share an id are each matched on their own
    text. Null ids are ignored when choosing `component_id`, so a row with a null id is kept only if
    no document in its group has an id.
    """
    keyed_docs = docs.select(document_key().alias("doc"), "text")
    signatures = map_texts(
        keyed_docs,
        similarity.signatures,
        SIGNATURE_SCHEMA,
        ["doc"],
        "text",
        _BATCH_BYTES,
    )
    signatures = materialize(signatures, "signatures")
    non_empty = signatures.filter("n_shingles > 0")
    candidates = _find_candidates(non_empty, block_shingles)
    profiles = _build_profiles(keyed_docs, candidates, similarity)

    residents = profiles.withColumns(
        {"visiting": F.lit(False), "component": F.col("node")}
    )
    # Blocks are disjoint, so their roots label components without a global graph search.
    members = candidates.join(
        _find_merge_edges(residents, similarity, among_residents=True), "node", "left"
    )
    members = members.withColumn("component", F.coalesce("neighbor", "node"))
    members = materialize(members.drop("doc", "neighbor"), "members")
    members = _merge_across_blocks(
        members, profiles, similarity, max(block_shingles // _MIN_WEIGHT, 1)
    )

    joined = lookup_join(
        signatures,
        _assign_component_ids(non_empty, members),
        ["node"],
        "left",
        spread_by=["doc"],
    )
    component_id = F.coalesce("component_id", "doc.doc_id")
    return joined.select(
        "doc.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc.doc_id")).alias("kept"),
        "doc",
    )
