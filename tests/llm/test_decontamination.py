"""Test detection of injected benchmark items, and alignment against a Smith-Waterman reference."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwarden.llm import decontamination
from fleetwarden.llm.alignment import GAP, MATCH, MISMATCH, align
from fleetwarden.llm.decontamination import (
    MatchingConfig,
    find_leaks,
    flag_contaminated,
)
from fleetwarden.llm.queries import contaminated_documents
from fleetwarden.llm.tables import SCHEMAS, read_table
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, prose, table
from tests.support import measuring, collect_sorted_rows

WORDS = st.lists(st.integers(0, 3), max_size=14)


def reference_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        substitution_score = MATCH if item[i] == passage[j] else MISMATCH
        candidates = (
            0,
            scores[i, j] + substitution_score,
            scores[i, j + 1] + GAP,
            scores[i + 1, j] + GAP,
        )
        scores[i + 1, j + 1] = max(candidates)
    return scores.max()


@settings(deadline=None, derandomize=True)
@given(WORDS, WORDS)
def test_align_returns_optimal_score_and_matching_span(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_flags_exact_and_edited_copies_but_not_clean_documents(spark):
    rng = Random(1)
    template = "which of the following statements about the passage is true"
    items = [f"{template} {prose(rng, 30)}" for _ in range(20)] + [
        prose(rng, 40),
        "qa qb qc qd",
    ]
    words = items[20].split()
    reworded = [f"other{n}" if n % 4 == 3 else word for n, word in enumerate(words)]
    cases = {
        "exact": (items[3], 3),
        "other case and marks": (" — ".join(words).upper(), 20),
        "every fourth word changed": (" ".join(reworded), 20),
        "words added and dropped": (
            " ".join([*words[:9], "x", "y", *words[9:18], *words[21:]]),
            20,
        ),
        "part of an item": (" ".join(words[10:26]), 20),
        "short item": (items[21], 21),
        "most of a short item": ("qa qb qc", None),
        "the shared wording": (template, None),
        "the same words shuffled": (" ".join(rng.sample(words, len(words))), None),
        "a phrase": (" ".join(words[:5]), None),
    }
    texts = [f"{prose(rng, 50)} {text} {prose(rng, 50)}" for text, _ in cases.values()]
    expected_item_ids = [item_id for _, item_id in cases.values()]
    texts += [f"{prose(rng, 100_000)} {items[7]} {items[5]}", *[items[0]] * 40]
    expected_item_ids += [5, *[0] * 40]
    clean_texts = [*EDGE_CASE_TEXTS, *(prose(rng, 300) for _ in range(60))]
    rows = [
        *enumerate(texts + clean_texts),
        (0, texts[0]),
        (None, items[1]),
        (None, "clean"),
    ]
    benchmark = [
        *enumerate(items),
        (90, items[3].upper()),
        (91, None),
        (92, "th er"),
        (5, items[5]),
    ]
    flagged = flag_contaminated(
        make_documents(spark, rows), table(spark, SCHEMAS["benchmark"], benchmark)
    )

    null_id_clean, null_id_leak, duplicate, *actual = collect_sorted_rows(flagged)
    assert [row[3] for row in actual] == expected_item_ids + [None] * len(clean_texts)
    assert all(row[1] == (row[3] is not None) for row in actual)
    assert duplicate == actual[0] == (0, True, 1, 3, 80, 1.0, 50, 90)
    assert actual[len(cases)][2:] == (2, 5, 80, 1.0, 100_040, 100_080)
    assert (null_id_clean[1], null_id_leak[3]) == (False, 1)


def count_leaked_items(spark, rng, items, quotes):
    """Embed each quote in a random document and return the number of items detected in each."""
    texts = [
        f"{prose(rng, 50, 'ru')} {quote} {prose(rng, 50, 'ru')}" for quote in quotes
    ]
    benchmark = table(spark, SCHEMAS["benchmark"], enumerate(items))
    flagged = flag_contaminated(make_documents(spark, enumerate(texts)), benchmark)
    return [n_items for _, n_items in collect_sorted_rows(flagged, "doc_id", "n_items")]


@pytest.mark.parametrize("n_items", [9, 200])
def test_detects_shared_passage_regardless_of_item_count(spark, n_items):
    rng = Random(2)
    passage = prose(rng, 40)
    phrases = [prose(rng, 4, "de") for _ in range(8)]
    edited = " ".join(
        "other" if n % 4 == 3 else word for n, word in enumerate(passage.split())
    )
    items = [f"{passage} {prose(rng, 10)}" for _ in range(n_items)]
    items += [f" {n} ".join(phrases) for n in range(n_items)]
    quotes = [passage, edited, " other ".join(phrases), " ".join(passage.split()[:10])]
    assert count_leaked_items(spark, rng, items, quotes) == [
        n_items,
        n_items,
        n_items,
        0,
    ]


def test_detects_shared_passage_of_common_words(spark):
    rng = Random(3)
    passage, *other_items = (
        " ".join(map(str, rng.choices(range(12), k=30))) for _ in range(151)
    )
    items = [f"{passage} question number {n}" for n in range(9)] + other_items
    assert count_leaked_items(spark, rng, items, [" ".join(passage.split()[5:18])]) == [
        9
    ]


def test_shared_template_yields_no_candidates_for_clean_documents(spark):
    rng = Random(4)
    template = "which of the following statements is true"
    items = [f"{template} {prose(rng, 25, 'de')}" for _ in range(2000)]
    texts = [
        f"{prose(rng, 30, 'ru')} {template} {prose(rng, 30, 'ru')}" for _ in range(2000)
    ]
    docs = make_documents(spark, enumerate([*texts, items[7]])).selectExpr(
        "doc_id doc", "text"
    )
    benchmark = table(spark, SCHEMAS["benchmark"], enumerate(items))
    unique_items = decontamination._deduplicate_items(
        benchmark, MatchingConfig.seed_words
    )
    with measuring(spark) as metrics:
        candidates = decontamination._find_candidates(
            docs, unique_items, MatchingConfig()
        )
    assert set(collect_sorted_rows(candidates, "doc")) == {(2000,)}
    assert metrics.rows_shuffled < 1_000_000


def test_recall_against_brute_force_alignment(spark):
    rng = Random(5)
    items = [prose(rng, rng.randint(30, 50)).split() for _ in range(20)]
    edits = {
        "third changed": lambda n, word: ["zz"] if n % 3 == 2 else [word],
        "third dropped": lambda n, word: [] if n % 3 == 2 else [word],
        "third added": lambda n, word: [word, "zz"] if n % 2 else [word],
        "random": lambda n, word: rng.choices(
            [[word], ["zz"], [], [word, "zz"]], [7, 1, 1, 1]
        )[0],
    }
    edited_copies = [
        (
            name,
            [
                *prose(rng, 9).split(),
                *(token for pair in enumerate(item) for token in edit(*pair)),
            ],
        )
        for name, edit in edits.items()
        for item in items
    ]
    docs = make_documents(
        spark, enumerate(" ".join(words) for _, words in edited_copies)
    )
    benchmark = table(spark, SCHEMAS["benchmark"], enumerate(map(" ".join, items)))
    actual_leaks = set(
        collect_sorted_rows(find_leaks(docs, benchmark), "doc_id", "item_id")
    )
    expected_leaks = {
        (doc_id, item_id)
        for doc_id, (_, words) in enumerate(edited_copies)
        for item_id, item in enumerate(items)
        if align(np.array(item), np.array(words)).score
        >= MATCH * MatchingConfig.enough_words
    }
    assert actual_leaks <= expected_leaks
    for name in edits:
        expected_for_edit = {
            leak for leak in expected_leaks if edited_copies[leak[0]][0] == name
        }
        assert (
            len(expected_for_edit & actual_leaks) >= 0.95 * len(expected_for_edit) > 10
        )


def test_empty_tables(spark):
    docs = make_documents(spark, [(1, "one two three four")])
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert collect_sorted_rows(
        flag_contaminated(docs, items.limit(0)), "contaminated"
    ) == [(False,)]
    assert flag_contaminated(docs.limit(0), items).collect() == []


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        text
        for _, text in collect_sorted_rows(read_table(spark, sample_dir, "benchmark"))
    ]
    docs = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    exact_match_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in items)
    }
    flagged_ids = {
        row[0]
        for row in collect_sorted_rows(contaminated_documents(spark, sample_dir))
        if row[1]
    }
    assert set() < exact_match_ids <= flagged_ids
    assert len(flagged_ids - exact_match_ids) <= len(docs) / 100
