"""Test collocation mining against a brute-force Python reference and against SQL."""

import re
import string
from collections import Counter
from random import Random

import pytest

from fleetwarden.llm import collocations
from fleetwarden.llm.collocations import (
    CollocationConfig,
    select_top_collocations,
    find_frequent_phrases,
    score_collocations,
)
from fleetwarden.llm.occurrences import Candidates
from fleetwarden.llm.queries import top_collocations
from fleetwarden.llm.statements import TOP_COLLOCATIONS_SQL
from tests.llm.support import EDGE_CASE_TEXTS, assert_agrees_with_sql, table
from tests.support import measuring, collect_sorted_rows

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
DOCS_SCHEMA = "lang string, text string"
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_collocations(rows, config, top_k):
    results = []
    for lang in {"und" if lang is None else lang for lang, _ in rows}:
        ngram_counts = Counter()
        for text in (
            text or ""
            for doc_lang, text in rows
            if ("und" if doc_lang is None else doc_lang) == lang
        ):
            for segment in re.split(
                r"[.,;:!?\n-\r]", text.translate(ASCII_LOWERCASE_MAP)
            ):
                words = tuple(re.findall(r"[^ \t]+", segment))
                for length in range(1, config.max_words + 1):
                    ngram_counts.update(
                        words[i : i + length] for i in range(len(words) - length + 1)
                    )
        n_words = sum(count for words, count in ngram_counts.items() if len(words) == 1)
        candidates = {
            " ".join(ngram): count
            for ngram, count in ngram_counts.items()
            if len(ngram) > 1 and count >= config.min_count
        }
        scored = []
        for phrase, count in candidates.items():
            containing_phrases = [
                other for other in candidates if f" {phrase} " in f" {other} "
            ]
            longer_counts = [
                candidates[other] for other in containing_phrases if other != phrase
            ]
            if not any(
                100 * longer_count >= config.absorbed_percent * count
                for longer_count in longer_counts
            ):
                words = tuple(phrase.split(" "))
                split_counts = [
                    (ngram_counts[words[:k]], ngram_counts[words[k:]])
                    for k in range(1, len(words))
                ]
                left, right = min(
                    split_counts,
                    key=lambda pair: 10**6 * count * count // (pair[0] * pair[1]),
                )
                scored.append(
                    (
                        phrase,
                        count,
                        left,
                        right,
                        n_words,
                        10**6 * count * count // (left * right),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        results += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return sorted(results)


def mine_collocation_rows(spark, rows, config, top_k, **kwargs):
    scored = score_collocations(
        find_frequent_phrases(table(spark, DOCS_SCHEMA, rows), config, **kwargs), config
    )
    return collect_sorted_rows(select_top_collocations(scored, top_k), *COLUMNS)


def make_edge_case_corpus():
    rng = Random(1)
    terms = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "ÉA",
        "éa",
        "K",
        "k",
        "😀",
        "ｚ",
        "x y",
        "new york city hall",
    ]
    separators = [" "] * 14 + ["  ", "\t", ". ", ",", "\n", "\r\n", "\v", "?!"]
    rows = [
        (
            lang,
            "".join(
                rng.choice(terms) + rng.choice(separators)
                for _ in range(rng.randrange(80))
            ),
        )
        for lang in rng.choices(["en", "de", "", "und", None], k=150)
    ]
    return (
        rows
        + rows[:9]
        + [("en", text) for text in EDGE_CASE_TEXTS]
        + [("la", "la " * 30_000)]
    )


def test_matches_reference_on_edge_cases_ties_and_overlaps(spark):
    rows = make_edge_case_corpus()
    config = CollocationConfig(min_count=3)
    assert (
        mine_collocation_rows(spark, rows, config, 40)
        == reference_collocations(rows, config, 40)
        != []
    )


def test_longer_phrases_match_reference_across_many_word_runs(spark, like_a_cluster):
    rows = make_edge_case_corpus()
    config = CollocationConfig(max_words=4, min_count=4, absorbed_percent=80)
    assert mine_collocation_rows(
        spark, rows, config, 10_000, run_words=300
    ) == reference_collocations(rows, config, 10_000)


def test_subphrase_is_absorbed_at_exactly_50_percent(spark):
    rows = [("half", "a b c." * 2 + "a b." * 2), ("less", "a b c." * 2 + "a b." * 3)]
    actual = mine_collocation_rows(spark, rows, CollocationConfig(min_count=2), 9)
    expected = [("half", 1, "a b c"), ("less", 1, "a b"), ("less", 2, "a b c")]
    assert [row[:3] for row in actual] == expected


def test_scores_are_exact_beyond_64_bits(spark):
    columns = ["lang", "phrase", "n", "count", "head_counts", "tail_counts"]
    phrases = spark.createDataFrame(
        [("en", "x y", 0, 10**14, [10**14 + 1], [10**14])], columns
    )
    assert collect_sorted_rows(score_collocations(phrases), "score") == [(999_999,)]


@pytest.mark.parametrize("rows", [[], [("en", None), (None, "too few words")]])
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert mine_collocation_rows(spark, rows, CollocationConfig(), 10) == []


def test_hot_phrase_is_shuffled_once_per_word_run(spark):
    with measuring(spark) as metrics:
        actual = mine_collocation_rows(
            spark, [("en", "la la. " * 5000)] * 20, CollocationConfig(), 5
        )
    assert actual == [("en", 1, "la la", 100_000, 200_000, 200_000, 200_000, 250_000)]
    assert metrics.rows_shuffled < 100


def test_multiword_phrases_are_grouped_and_joined_on_one_integer_key(
    spark, monkeypatch
):
    original_groups = Candidates.groups
    keys_and_schemas = set()

    def spy_groups(candidates):
        rows = original_groups(candidates)
        if not candidates.are_words:
            keys_and_schemas.add((*candidates.key, rows.schema.simpleString()))
        return rows

    monkeypatch.setattr(Candidates, "groups", spy_groups)
    rows = [
        ("en", "a b c. c b a"),
        (None, "a b c"),
        ("und", "a b c"),
        ("en", None),
        ("", ""),
    ] * 2
    config = CollocationConfig(min_count=2)
    assert (
        mine_collocation_rows(spark, rows, config, 9, run_words=3)
        == reference_collocations(rows, config, 9)
        != []
    )
    assert keys_and_schemas == {("code", "struct<run:bigint,code:bigint,count:bigint>")}


@pytest.mark.parametrize("bound", [3_037_000_499, 3_037_000_500, 1 << 62])
def test_phrase_codes_do_not_collide_at_or_beyond_64_bits(spark, monkeypatch, bound):
    original_frequent_groups = collocations._frequent_groups

    def assign_ids_near_bound(*args):
        frequent, _ = original_frequent_groups(*args)
        return frequent.withColumn("item", bound - 1 - frequent["item"]), bound

    monkeypatch.setattr(collocations, "_frequent_groups", assign_ids_near_bound)
    rows = make_edge_case_corpus()
    config = CollocationConfig(min_count=3)
    assert mine_collocation_rows(
        spark, rows, config, 10_000, run_words=300
    ) == reference_collocations(rows, config, 10_000)


def test_top_collocations_matches_sql(spark, sample_dir):
    assert_agrees_with_sql(
        top_collocations(spark, sample_dir), TOP_COLLOCATIONS_SQL, sample_dir
    )
