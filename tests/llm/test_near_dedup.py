"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fleetwarden.llm import near_dedup
from fleetwarden.llm.minhash import SimilarityConfig
from fleetwarden.llm.near_dedup import find_near_duplicate_groups
from fleetwarden.llm.queries import near_duplicates
from fleetwarden.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, sort_rows, prose
from tests.support import collect_sorted_rows

COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def brute_force_near_dedup(rows, n):
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, bool(w)))}
        for w in tokenized
    ]
    groups = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if groups[i] != groups[j] and 0 < 4 * len(left) <= 5 * len(right) <= 6.25 * len(
            left
        ):
            if 9 * len(left & right) >= 4 * (len(left) + len(right)):
                groups = [
                    groups[i] if group == groups[j] else group for group in groups
                ]
    min_id_by_group = {}
    for doc_id, group in sort_rows(
        (doc_id, group) for (doc_id, _), group in zip(rows, groups)
    ):
        if doc_id is not None:
            min_id_by_group.setdefault(group, doc_id)
    return sort_rows(
        (
            doc_id,
            len(shingles),
            min_id_by_group.get(group),
            doc_id == min_id_by_group.get(group),
        )
        for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups)
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = str(rng.random())
    return " ".join(words)


def numbers(start, end):
    return " ".join(map(str, range(start, end)))


@pytest.mark.usefixtures("like_a_cluster")
def test_groups_spanning_many_blocks_match_brute_force(spark):
    rng = Random(1)
    dense_group_base = prose(rng, 150)
    sparse_group_base = prose(rng, 100)
    texts = [
        apply_random_edits(rng, dense_group_base, rng.choice([0, 0, 1, 2, 9]))
        for _ in range(90)
    ]
    texts += [
        apply_random_edits(rng, sparse_group_base, rng.choice([2, 3, 4, 5]))
        for _ in range(50)
    ]
    texts += [numbers(n, n + 61) for n in range(0, 150, 5)]
    # The first pair has a Jaccard similarity of exactly 80%; the second is just below that.
    texts += [
        numbers(1000, 1081),
        numbers(1000, 1101),
        numbers(2000, 2080),
        numbers(2000, 2101),
    ]
    texts += ["Word", "word\n", "É", "é", *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    groups = find_near_duplicate_groups(
        make_documents(spark, rows), SimilarityConfig(2), block_shingles=12_000
    )
    assert collect_sorted_rows(groups, *COLUMNS) == brute_force_near_dedup(rows, 2)


@pytest.fixture
def visitors(monkeypatch):
    """Return a list that records the number of `visiting` rows per block in each merge pass."""
    counts, original_merge = [], near_dedup._merged_by

    def merge_spy(block_members, *args):
        counts.extend(
            Counter(
                collect_sorted_rows(block_members.filter("visiting"), "block")
            ).values()
        )
        return original_merge(block_members, *args)

    monkeypatch.setattr(near_dedup, "_merged_by", merge_spy)
    return counts


def fill_template(template, index, n_words):
    return f"{template} {numbers(1000 * index, 1000 * index + n_words)}"


def test_skips_comparisons_for_many_documents_just_below_threshold(spark, visitors):
    rows = [(n, fill_template(numbers(0, 81), n, 11)) for n in range(1, 400)]
    groups = find_near_duplicate_groups(
        make_documents(spark, rows), SimilarityConfig(2), block_shingles=4000
    )
    assert collect_sorted_rows(groups, *COLUMNS) == [(n, 91, n, True) for n, _ in rows]
    assert visitors == []


@pytest.mark.usefixtures("like_a_cluster")
def test_finds_pairs_at_threshold_in_skewed_data_with_bounded_blocks(spark, visitors):
    # Two texts with 10 unique words each have a Jaccard similarity of exactly 80%.
    texts = [fill_template(numbers(0, 81), n, 10 + n % 3) for n in range(1, 300)]
    texts += [f"{texts[1]} {suffix}" for suffix in range(20)]
    rows = list(enumerate(texts))
    groups = find_near_duplicate_groups(
        make_documents(spark, rows), SimilarityConfig(2), block_shingles=4000
    )
    assert collect_sorted_rows(groups, *COLUMNS) == brute_force_near_dedup(rows, 2)
    assert 0 < max(visitors) <= 16


def test_handles_long_and_short_texts_duplicate_rows_and_null_ids(spark):
    rng = Random(2)
    long_text = prose(rng, 100_000)
    short_text = prose(rng, 60)
    rows = [
        (7, long_text),
        (3, apply_random_edits(rng, long_text, 500)),
        (3, short_text),
        (4, short_text),
        (4, short_text),
        (None, short_text),
    ]
    rows += [
        (None, "alone"),
        (None, None),
        (8, "a b c"),
        (9, "A  b\nc"),
        (10, "a b c d"),
    ]
    assert collect_sorted_rows(
        find_near_duplicate_groups(make_documents(spark, rows)), *COLUMNS
    ) == brute_force_near_dedup(rows, 5)


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(("shared", "error"), [(400, 0.03), (475, 0.015), (500, 1e-9)])
def test_sketch_estimates_are_unbiased_with_lower_variance_at_high_similarity(
    shared, error
):
    similarity = SimilarityConfig(1)
    starts = range(0, 200_000, 1000)
    texts = pa.array(
        [numbers(start, start + n) for start in starts for n in (shared, 500)]
    )
    sketches = [
        np.frombuffer(sketch, np.uint64) for sketch in similarity.profiles(texts)[2]
    ]
    pairs = zip(sketches[::2], sketches[1::2])
    estimates = np.array(
        [similarity.estimate(left, right[None])[0] for left, right in pairs]
    )
    assert estimates.mean() == pytest.approx(shared / 500, abs=error / 4)
    assert estimates.std() < error
    assert estimates.min() > similarity.least_estimate


def test_query_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        near_duplicates(spark, sample_dir)
    ) == brute_force_near_dedup(rows, 2)
