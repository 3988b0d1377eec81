"""Tests for graph and similarity algorithms against brute force, forcing multiple passes."""

from fractions import Fraction
from hashlib import sha256
from random import Random

import pytest

from fleetwarden.operators.graphs import connected_components, shortest_hop_counts
from fleetwarden.operators.similarity import find_similar_sets
from tests.support import measuring, collect_sorted_rows, settings

EDGES_SCHEMA = "node string, neighbor string"

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def name(node_index):
    return sha256(str(node_index).encode()).hexdigest()[:8]


def bfs_distances(seeds, edges):
    distances, frontier, depth = {}, set(seeds), 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            b for a, b in edges if a in frontier and b not in distances
        }, depth + 1
    return distances


@pytest.fixture
def small_batches(spark):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        yield


@pytest.mark.usefixtures("small_batches")
def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = Random(1)
    index_pairs = [(n, n + 1) for n in range(200)] + [(300, n) for n in range(300, 450)]
    index_pairs += [
        (rng.randrange(500, 640), rng.randrange(500, 640)) for _ in range(70)
    ]
    edges = [(name(a), name(b)) for a, b in index_pairs]
    undirected_edges = edges + [(b, a) for a, b in edges]
    expected = {}
    for node, _ in sorted(undirected_edges):
        if node not in expected:
            expected |= dict.fromkeys(bfs_distances([node], undirected_edges), node)
    result_df = connected_components(
        spark.createDataFrame(edges, EDGES_SCHEMA), edges_in_memory=100
    )
    assert collect_sorted_rows(result_df) == sorted(expected.items())


def test_shortest_hop_counts_on_cyclic_graph(spark):
    rng = Random(2)
    edges = [(name(rng.randrange(120)), name(rng.randrange(120))) for _ in range(360)]
    seeds = [name(0), name(1), name(1), "isolated"]
    result_df = shortest_hop_counts(
        spark.createDataFrame([(seed,) for seed in seeds], "node string"),
        spark.createDataFrame(edges, EDGES_SCHEMA),
        plain_hops=1,
    )
    assert collect_sorted_rows(result_df) == sorted(bfs_distances(seeds, edges).items())


def test_shortest_hop_counts_traverses_entire_deep_chain(spark):
    edges_df = spark.range(3000).selectExpr(
        "string(id) node", "string(id + 1) neighbor"
    )
    result_df = shortest_hop_counts(
        edges_df.filter("node = '0'"), edges_df, plain_hops=1
    )
    assert dict(collect_sorted_rows(result_df)) == {str(n): n for n in range(3001)}


def test_similarity_search_has_no_false_negatives(spark):
    rng, threshold = Random(3), Fraction(7, 10)
    sets = [
        set(rng.sample(range(24), rng.randint(13, 20))) | {100 + n} for n in range(260)
    ]
    sets += [set(range(500, 510)), set(range(500, 507)), set(range(500, 506)), set()]
    known_ids = {*range(60), 260}
    jaccard = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a in set(range(len(sets))) - known_ids
        for b in known_ids
    }
    rows = [(n, n in known_ids, list(elements)) for n, elements in enumerate(sets)]
    sets_df = spark.createDataFrame(
        rows, "id int, is_known boolean, elements array<bigint>"
    )
    matches = collect_sorted_rows(find_similar_sets(sets_df, threshold, widening=4))

    assert [a for a, _, _ in matches] == sorted(
        {a for (a, _), s in jaccard.items() if s >= threshold}
    )
    assert all(score == float(jaccard[a, b]) >= 0.7 for a, b, score in matches)
    assert (261, 260, 0.7) in matches
    assert 20 < len(matches) < 180


def test_shuffle_rows_scale_linearly_for_sets_just_below_threshold(spark):
    def count_shuffle_rows(n):
        # Query sets overlap heavily with both known groups, so no filter can prune them early.
        elements_expr = (
            "array(sequence(1, 20), sequence(9, 28), sequence(5, 24))[id % 3]"
        )
        sets_df = spark.range(100, 100 + n).selectExpr(
            "id",
            "id % 3 < 2 as is_known",
            f"array_append({elements_expr}, id) as elements",
        )
        with measuring(spark) as metrics:
            assert find_similar_sets(sets_df, Fraction(7, 10)).isEmpty()
        return metrics.rows_shuffled

    assert count_shuffle_rows(1500) < 6 * count_shuffle_rows(300)
