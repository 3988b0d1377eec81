"""Tests for the sharded bigram model against a dict-based reference, and for the quality rules."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwarden.llm import quality_rules
from fleetwarden.llm.kneser_ney import fit_bigram_model, compute_perplexities
from fleetwarden.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    compute_text_metrics,
)
from fleetwarden.llm.queries import quality_filter_results
from fleetwarden.llm.routing import pack, unpack
from fleetwarden.llm.statements import TEXT_MEASURES_SQL
from fleetwarden.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    make_documents,
    prose,
    table,
)
from tests.support import measuring, collect_sorted_rows

DOCS_WITH_LANG_SCHEMA = "doc_id long, text string, lang string"


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.int64))).tolist() == values


def make_discount_fn(counts):
    n = Counter(counts)
    y = n[1] / (n[1] + 2 * n[2])
    discounts = [0] + [c - (c + 1) * y * n[c + 1] / n[c] for c in (1, 2, 3)]
    assert min(discounts[1:]) > 0
    return lambda count: discounts[min(count, 3)]


def build_reference_model(bigrams, min_count, vocab_size):
    context_counts = Counter(second for _, second in bigrams)
    bigram_discount = make_discount_fn(bigrams.values())
    unigram_discount = make_discount_fn(context_counts.values())
    uniform_mass = sum(map(unigram_discount, context_counts.values())) / vocab_size
    totals = Counter()
    discounted_totals = Counter()
    discounted_counts = defaultdict(float)
    for (first, second), count in bigrams.items():
        discounted_counts[first, second] = (
            count - bigram_discount(count) if count >= min_count else 0
        )
        totals[first] += count
        discounted_totals[first] += discounted_counts[first, second]

    def probability(first, second):
        unigram_prob = (
            context_counts[second]
            - unigram_discount(context_counts[second])
            + uniform_mass
        ) / len(bigrams)
        total = totals[first] or 1
        return (
            discounted_counts[first, second] / total
            + (1 - discounted_totals[first] / total) * unigram_prob
        )

    return probability


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("min_count", "shard_bytes", "n_common"), [(1, 900, 10), (3, 20_000, 50)]
)
def test_perplexities_match_reference_model(spark, min_count, shard_bytes, n_common):
    rng = Random(1)
    texts = [
        " ".join(str(int(3000 ** rng.random())) for _ in range(150)) for _ in range(90)
    ]
    model = fit_bigram_model(
        make_documents(spark, enumerate(texts[:80])),
        min_count,
        shard_bytes=shard_bytes,
        n_common=n_common,
    )
    texts += EDGE_CASE_TEXTS

    def extract_bigrams(text):
        words = (text or "").encode().split()
        return list(zip([None, *words], words))

    counts = Counter(bigram for text in texts[:80] for bigram in extract_bigrams(text))
    vocabulary = {second for _, second in counts} | {b"unknown"}
    probability = build_reference_model(counts, min_count, len(vocabulary))
    first_word = extract_bigrams(texts[0])[1][0]
    assert sum(probability(first_word, word) for word in vocabulary) == pytest.approx(1)
    actual = collect_sorted_rows(
        compute_perplexities(make_documents(spark, enumerate(texts)), model)
    )
    for text, (_, perplexity) in zip(texts, actual, strict=True):
        neg_log_probs = [
            -math.log(probability(*bigram)) for bigram in extract_bigrams(text)
        ]
        assert perplexity == (
            pytest.approx(math.exp(np.mean(neg_log_probs)), rel=1e-3)
            if neg_log_probs
            else None
        )


def test_text_metrics_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        "é😀\u00a0x\vy <a&b> #": (4, 11, 4, 0, 0),
        "a\n \na\n \na \na": (4, 4, 0, 2, 4),
        "a b c d a b c e b c": (10, 10, 0, 0, 6),
        "a b c": (3, 3, 0, 0, 0),
        "a b C a b c": (6, 6, 0, 0, 0),
        "ab " * 200_000: (200_000, 400_000, 0, 0, 200_000),
    }
    actual = collect_sorted_rows(
        compute_text_metrics(make_documents(spark, enumerate(cases)))
    )
    assert [row[1:] for row in actual] == list(cases.values())


@pytest.mark.parametrize("spare_copies", [False, True])
def test_perplexity_bands_are_computed_per_language(spark, spare_copies):
    rng = Random(2)

    def make_gibberish():
        return " ".join(f"{rng.getrandbits(40):x}" for _ in range(80))

    boilerplate = prose(rng, 80)
    cases = [(prose(rng, 80), "en", True) for _ in range(120)]
    cases += [(make_gibberish(), None, True) for _ in range(10)]
    cases += [(make_gibberish(), "en", False), (prose(rng, 50, "ru"), "ru", True)]
    cases += [(boilerplate, "en", spare_copies)] * 20
    cases += [
        (prose(rng, 49), "en", False),
        ("a b " * 40, "xx", False),
        (None, None, False),
    ]
    rows = [(n, text, lang) for n, (text, lang, _) in enumerate(cases)]
    docs = table(
        spark, DOCS_WITH_LANG_SCHEMA, [*rows, rows[0], (None, prose(rng, 80), "en")]
    )
    result_df = apply_quality_rules(docs, QualityRules(spare_copies=spare_copies))
    null_id_row, duplicate_row, *actual = collect_sorted_rows(
        result_df, "doc_id", "kept", "perplexity"
    )
    assert [kept for _, kept, _ in actual] == [kept for *_, kept in cases]
    assert (
        null_id_row[:2] == (None, True)
        and duplicate_row == actual[0]
        and actual[-1][2] is None
    )


def test_duplicates_do_not_change_filter_outcome(spark):
    rng = Random(3)
    article = prose(rng, 300)
    menu = " | ".join(prose(rng, 150).split())
    noise = " ".join(f"{rng.getrandbits(40):x}" for _ in range(300))
    good_texts = [prose(rng, 300) for _ in range(40)] + [
        f"{article} {n}" for n in range(10)
    ]
    texts = [*good_texts, menu, *[noise] * 6]
    docs = table(
        spark, DOCS_WITH_LANG_SCHEMA, [(n, text, "en") for n, text in enumerate(texts)]
    )
    actual = apply_quality_rules(docs).orderBy("doc_id").collect()
    assert [row.kept for row in actual] == [text in good_texts for text in texts]
    near_duplicate_row, menu_row = actual[len(good_texts) - 1 : len(good_texts) + 1]
    assert near_duplicate_row.perplexity < near_duplicate_row.lower_band
    assert (
        menu_row.backoff_perplexity < menu_row.backoff_lower_band
        and not menu_row.base_failed
    )


@pytest.mark.parametrize("n_other_texts", [1, 3000])
def test_rejects_gibberish_regardless_of_vocabulary_size(spark, n_other_texts):
    rng = Random(4)
    # Synthetic gibberish, plus a synthetic language where each text adds 1,000 new words.
    gibberish = [
        " ".join(f"{rng.getrandbits(40):x}" for _ in range(80)) for _ in range(5)
    ]
    texts = [prose(rng, 80) for _ in range(60)] + gibberish
    rows = [(n, text, "en") for n, text in enumerate(texts)]
    for n in range(len(texts), len(texts) + n_other_texts):
        rows.append((n, " ".join(f"{n}-{position}" for position in range(1000)), "xx"))
    result_df = apply_quality_rules(table(spark, DOCS_WITH_LANG_SCHEMA, rows))
    actual = collect_sorted_rows(result_df, "doc_id", "kept")[: len(texts)]
    assert [kept for _, kept in actual] == [text not in gibberish for text in texts]


def test_backoff_perplexity_is_per_text_for_duplicate_ids(spark):
    texts = [prose(Random(5), 80), "a b c"]
    rows = [
        *enumerate(texts),
        *((doc_id, text) for doc_id in (2, None) for text in texts),
    ]
    result_df = apply_quality_rules(
        table(spark, DOCS_WITH_LANG_SCHEMA, [(*row, "en") for row in rows])
    )
    actual = collect_sorted_rows(result_df, "backoff_perplexity")
    assert list(Counter(actual).values()) == [3, 3]


def test_multi_hop_routing_keeps_shuffle_rows_subquadratic_in_shard_count(spark):
    rng = Random(7)
    texts = [prose(rng, 500) for _ in range(60)]
    docs = make_documents(spark, [*enumerate(texts), (None, "")])
    n_bytes = sum(map(len, texts))

    def score_and_measure_shuffle(**shard_options):
        with measuring(spark) as metrics:
            rows = collect_sorted_rows(
                compute_perplexities(
                    docs, fit_bigram_model(docs, 2, n_common=64, **shard_options)
                )
            )
        return rows, metrics.rows_shuffled

    (expected, baseline_shuffle_rows), n_shards = score_and_measure_shuffle(), 49
    actual, shuffle_rows = score_and_measure_shuffle(
        shard_bytes=n_bytes // n_shards + 1, fan_out=7
    )
    assert actual == expected
    assert shuffle_rows - baseline_shuffle_rows < n_shards**2


def test_perplexity_bands_match_numpy_and_are_inclusive(spark):
    rng = np.random.default_rng(6)
    log_perplexities = {"wide": rng.normal(6, 1, 99), "narrow": rng.normal(5, 0.01, 50)}
    log_perplexities["copied"] = np.append(rng.normal(6, 0.5, 60), [1.0] * 40)
    rows = [
        (lang, *[math.exp(value)] * 2)
        for lang, values in log_perplexities.items()
        for value in values
    ]
    scored_df = spark.createDataFrame(
        rows, ["lang", "perplexity", "backoff_perplexity"]
    )
    bands_df = quality_rules.compute_perplexity_bands(scored_df)
    for lang, *actual in collect_sorted_rows(bands_df):
        q1, median, q3 = np.percentile(log_perplexities[lang].round(3), [25, 50, 75])
        quartile_gaps = np.array([median - q1, q3 - median])
        quartile_gaps = quartile_gaps.clip(max=2 * quartile_gaps.min())
        margins = np.maximum(quartile_gaps + 2 * quartile_gaps.sum(), math.log(2))
        assert actual == pytest.approx([*np.exp(median + margins * [-1, 1])] * 2)

    def evaluate_band_filter(perplexity_expr, backoff_expr):
        input_df = bands_df.selectExpr(
            "*", f"{perplexity_expr} perplexity", f"{backoff_expr} backoff_perplexity"
        )
        return set(
            collect_sorted_rows(
                input_df.select(quality_rules._is_in_bands(QualityRules()))
            )
        )

    assert evaluate_band_filter("upper_band", "backoff_lower_band") == {(True,)}
    assert evaluate_band_filter("upper_band * 1.001", "backoff_lower_band") == {
        (False,)
    }
    assert evaluate_band_filter("upper_band", "backoff_lower_band / 1.001") == {
        (False,)
    }


def test_empty_input(spark):
    assert apply_quality_rules(table(spark, DOCS_WITH_LANG_SCHEMA, [])).collect() == []


def test_query_matches_sql_and_most_labels(spark, sample_dir):
    result_df = quality_filter_results(spark, sample_dir)
    assert_agrees_with_sql(result_df, TEXT_MEASURES_SQL, sample_dir)
    labelled_df = result_df.where("NOT base_failed").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rate = labelled_df.toPandas().groupby("quality").kept.mean()
    assert pass_rate[1] > 0.97 and pass_rate[0] < 0.1
