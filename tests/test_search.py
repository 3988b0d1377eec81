"""Tests for the pattern index against a brute-force search, and for the sweep built on it."""

import re
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from fleetwarden.operators import bloom
from fleetwarden.operators.keyed import FEW_SALTS
from fleetwarden.operators.search import PatternIndex
from fleetwarden.operators.sweep.threats import Threats, rule_table, signature_pattern
from fleetwarden.sources.scratch import materialize
from tests.support import measuring, collect_sorted_rows, settings

# The Cyrillic letter has the same low byte as the digit 0.
ALPHABET = "ab0а😀.\n\\*\0"


def search(spark, patterns, texts, wildcard):
    texts_df = spark.createDataFrame(
        pa.table({"n": range(len(texts)), "text": texts})
    ).coalesce(2)
    index = PatternIndex(rule_table(spark, tuple(patterns)), wildcard)
    return collect_sorted_rows(index.matches(texts_df, "text").distinct())


def brute_force_search(patterns, texts, wildcard):
    to_regex = signature_pattern if wildcard else re.escape
    return sorted(
        (n, pattern)
        for pattern in set(patterns) - {None}
        for regex in [re.compile(to_regex(pattern))]
        for n, text in enumerate(texts)
        if text is not None and regex.search(text)
    )


@pytest.mark.parametrize(
    ("wildcard", "filter_words"), [(".", 1 << 21), (None, 1 << 21), (".", 1)]
)
def test_matches_equal_brute_force_even_with_saturated_bloom_filter(
    spark, like_a_cluster, monkeypatch, wildcard, filter_words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", filter_words)
    rng = Random(1)
    texts = [
        "".join(rng.choices(ALPHABET, [9, 9, *[1] * 8], k=n)) for n in range(150)
    ] + [None]
    patterns = [None, "", "a", "a", "\n", *("." * n for n in (1, 3, 40, 90, 200))]
    for text in rng.choices(texts[:-1], k=400):
        substring = text[rng.randrange(len(text) + 1) :][
            : rng.choice([2, 5, 9, 20, 70])
        ]
        replacement = rng.choice([".", ".", "b", "0"])
        patterns.append(
            "".join(replacement if rng.random() < 0.1 else c for c in substring)
        )
        patterns.append(rng.choice([f".{text}", f"{text}.", f"{text}\0", text]))
    assert search(spark, patterns, texts, wildcard) == brute_force_search(
        patterns, texts, wildcard
    )


def test_matches_span_block_boundaries_but_not_rows(spark):
    pattern = "a-long-and-rare.pattern-" + "x" * 300
    texts = [" " * (32_768 - 1 - len(pattern)) + pattern for _ in range(40)]
    texts += [" " * n + pattern + " " * (32_768 - n - len(pattern)) for n in range(60)]
    texts += [pattern[:20], pattern[20:]]
    assert search(spark, [pattern], texts, ".") == [(n, pattern) for n in range(100)]


def test_shuffles_only_matching_snippets_with_many_similar_patterns(
    spark, like_a_cluster
):
    domains_df = spark.range(100_000).selectExpr(
        "concat('cdn-', id, '.attackers-domain.invalid')"
    )
    padding_expr = (
        "repeat('<?php echo 1; // https://www.attackers-domain.invalid/ ', 40)"
    )
    text_expr = f"concat({padding_expr}, 'cdn-', if(id < 5, id, id + 100000), '.attackers-domain.invalid') t"
    texts_df = materialize(spark.range(2000).selectExpr("id", text_expr), "t")
    index = PatternIndex(domains_df)
    expected = [(n, f"cdn-{n}.attackers-domain.invalid") for n in range(5)]
    with measuring(spark) as baseline_metrics:
        assert (
            collect_sorted_rows(
                index.matches(texts_df.filter("id < 5"), "t").distinct()
            )
            == expected
        )
    with measuring(spark) as full_metrics:
        assert collect_sorted_rows(index.matches(texts_df, "t").distinct()) == expected
    assert full_metrics.rows_shuffled - baseline_metrics.rows_shuffled < 2000
    assert full_metrics.bytes_shuffled - baseline_metrics.bytes_shuffled < 200_000


def test_texts_matching_only_short_ngrams_are_not_shuffled(spark, like_a_cluster):
    words = [
        "".join(Random(n).choices("abcdefghijklmnopqrstuvwxyz", k=6))
        for n in range(100)
    ]
    index = PatternIndex(rule_table(spark, tuple(f"'.{word}'" for word in words)), ".")
    near_misses = "; ".join(f"echo '{word}'" for word in words)
    arrow_table = pa.table(
        {"n": range(500), "text": [f"'x{words[0]}'", *[near_misses] * 499]}
    )
    texts_df = materialize(spark.createDataFrame(arrow_table), "t")
    expected = [(0, f"'.{words[0]}'")]
    with measuring(spark) as baseline_metrics:
        assert (
            collect_sorted_rows(index.matches(texts_df.filter("n = 0"), "text"))
            == expected
        )
    with measuring(spark) as full_metrics:
        assert collect_sorted_rows(index.matches(texts_df, "text")) == expected
    assert full_metrics.rows_shuffled - baseline_metrics.rows_shuffled < 500


@pytest.mark.parametrize("n_shapes", [0, 150, 1000])
def test_matches_equal_brute_force_regardless_of_shape_limit(
    spark, monkeypatch, n_shapes
):
    monkeypatch.setattr("fleetwarden.operators.search._MAX_SHAPES", n_shapes)
    monkeypatch.setattr("fleetwarden.operators.search._BLOCK_CHARS", 101)
    rng = Random(2)
    texts = ["".join(rng.choices(ALPHABET, [9, 9, *[1] * 8], k=n)) for n in range(150)]
    patterns = ["..."]
    for text in rng.choices(texts, k=400):
        substring = text[rng.randrange(len(text) + 1) :][: rng.randrange(1, 120)]
        patterns.append(
            "".join(rng.choice("..b") if rng.random() < 0.1 else c for c in substring)
        )
    assert search(spark, patterns, texts, ".") == brute_force_search(
        patterns, texts, "."
    )


def test_matches_for_most_frequent_patterns_are_not_shuffled(spark):
    index = PatternIndex(spark.range(3000).selectExpr("md5(string(id))"))
    text_expr = (
        "concat_ws(' ', md5(string(id % 3)), if(id < 100, md5(string(id + 3)), null)) t"
    )
    texts_df = materialize(spark.range(20_000).selectExpr("id", text_expr), "t")
    low_broadcast_threshold_conf = {"spark.sql.autoBroadcastJoinThreshold": "30k"}
    with settings(spark, low_broadcast_threshold_conf), measuring(spark) as metrics:
        matches = collect_sorted_rows(index.matches(texts_df, "t"))
    assert matches == collect_sorted_rows(
        texts_df.selectExpr("id", "explode(split(t, ' '))")
    )
    assert metrics.rows_shuffled < 3000 * FEW_SALTS + 1000


def test_large_threat_lists_are_stored_as_dataframes(spark):
    kind_expr = "if(id < 3, 'slug', if(id < 20, 'signature', 'c2_domain')) kind"
    threats = Threats.from_table(
        spark.range(1000).selectExpr(kind_expr, "string(id) pattern")
    )
    assert threats.slugs == ("0", "1", "2")
    assert isinstance(threats.signatures, DataFrame) and isinstance(
        threats.c2_domains, DataFrame
    )
    assert isinstance(
        Threats(signatures=tuple(map(str, range(17)))).signatures, DataFrame
    )
