"""Tests for the toxicity tagger using brute force, synthetic insults and held-out labels."""

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fleetwarden.llm import chain_crf, toxicity
from fleetwarden.llm.queries import toxicity_scores
from fleetwarden.llm.tables import read_table
from fleetwarden.llm.toxicity import (
    SPANS_SCHEMA,
    TrainingConfig,
    fit_tagger,
    tag_documents,
    sample_training_data,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, prose, table
from tests.support import collect_sorted_rows

# These insults are made up for the test.
INSULTS = ["blorpface", "snarkwit", "жмурло"]
LABELS_SCHEMA = "doc_id long, label int"


def enumerate_taggings(emissions, coupling):
    tags = np.array(list(product([0, 1], repeat=len(emissions))))
    continues = np.pad(tags[:, 1:] * tags[:, :-1], [(0, 0), (1, 0)])
    weights = np.exp(tags @ emissions + coupling * continues.sum(axis=1))
    return (
        weights @ tags / weights.sum(),
        weights @ continues / weights.sum(),
        weights.sum(),
    )


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 2.5])
def test_marginals_match_brute_force_enumeration(coupling):
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 11, 60)
    emissions = rng.normal(0, 3, counts.sum())
    actual = chain_crf.forward_backward(emissions, coupling, counts)
    sequences = [seq for seq in np.split(emissions, np.cumsum(counts)) if len(seq)]
    inside, continues, normalizers = zip(
        *(enumerate_taggings(seq, coupling) for seq in sequences)
    )
    assert actual.inside == pytest.approx(np.concatenate(inside))
    assert actual.continues == pytest.approx(np.concatenate(continues))
    assert actual.log_partition == pytest.approx(np.log(normalizers).sum())


def test_long_sequence_with_extreme_emissions_matches_log_space_recursion():
    emissions = np.random.default_rng(2).choice([-150.0, -1.0, 0.5, 150.0], 20_000)
    outside, inside = 0.0, -np.inf
    for emission in emissions:
        outside, inside = np.logaddexp(outside, inside), emission + np.logaddexp(
            outside, inside + 4
        )
    actual = chain_crf.forward_backward(emissions, 4.0, np.array([len(emissions)]))
    assert actual.log_partition == pytest.approx(np.logaddexp(outside, inside))
    assert ((actual.inside >= 0) & (actual.inside <= 1)).all()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    batch = chain_crf.TaggedBatch(
        list(rng.integers(0, 5, (2, 30))), np.array([12, 0, 18]), rng.random(30) < 0.4
    )

    def evaluate_loss(params):
        return chain_crf.loss_and_gradient(
            chain_crf.ChainCrf(params[:5], params[5], -1.0), batch
        )

    params = rng.normal(size=6)
    loss_deltas = [
        evaluate_loss(params + step)[0] - evaluate_loss(params - step)[0]
        for step in np.eye(6) * 1e-6
    ]
    assert np.append(*evaluate_loss(params)[1:]) == pytest.approx(
        np.array(loss_deltas) / 2e-6, abs=1e-5
    )


def make_toxic_text(rng, phrases=INSULTS):
    """Return a text containing two randomly chosen phrases, along with their character spans."""
    text, spans = "", []
    for _ in range(2):
        text += f"İ😀 {prose(rng, rng.randint(5, 30), rng.choice(['en', 'ru']))} — "
        phrase = rng.choice([str.upper, str.lower])(rng.choice(phrases))
        spans.append({"start": len(text), "end": len(text) + len(phrase)})
        text += f"{phrase}! "
    return text, spans


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(4)
    texts = [make_toxic_text(rng)[0] for _ in range(100)]
    texts += [f"İ {prose(rng, 40, rng.choice(['en', 'ru']))}" for _ in range(300)]
    labels = [(n, int(n < 100)) for n in range(400)]
    return fit_tagger(
        make_documents(spark, enumerate(texts)), table(spark, LABELS_SCHEMA, labels)
    )


def test_learns_insult_spans_from_document_labels_only(spark, tagger):
    rng = Random(5)
    cases = [make_toxic_text(rng) for _ in range(20)] + [
        (prose(rng, 200), []) for _ in range(20)
    ]
    tagged_df = tag_documents(
        make_documents(spark, enumerate(text for text, _ in cases)), tagger
    )
    actual = tagged_df.orderBy("doc_id").toArrow().to_pylist()
    assert [row["spans"] for row in actual] == [spans for _, spans in cases]
    assert [row["score"] >= 0.7 for row in actual] == [True] * 20 + [False] * 20


def test_learns_toxic_phrases_of_benign_words_from_span_labels(spark):
    rng = Random(6)
    toxic_examples = [make_toxic_text(rng, ["soggy turnip"]) for _ in range(150)]
    clean_texts = [
        f"{prose(rng, 9)} soggy {prose(rng, 9)} turnip {prose(rng, 9)}"
        for _ in range(150)
    ]
    texts = [text for text, _ in toxic_examples] + clean_texts
    invalid_spans = [
        None,
        {"start": None, "end": 3},
        {"start": 9, "end": 2},
        {"start": 900, "end": 901},
    ]
    labels = [(n, 1, spans) for n, (_, spans) in enumerate(toxic_examples[:-1])]
    labels += [(n, 0, invalid_spans if n % 2 else None) for n in range(150, 299)]
    docs = make_documents(spark, enumerate(texts))
    model = fit_tagger(
        docs,
        table(spark, f"{LABELS_SCHEMA}, spans {SPANS_SCHEMA}", labels),
        spans="spans",
    )
    held_out = (
        tag_documents(docs.filter("doc_id IN (149, 299)"), model)
        .orderBy("doc_id")
        .toArrow()
    )
    assert held_out["spans"].to_pylist() == [toxic_examples[-1][1], []]


def test_benign_words_in_duplicated_toxic_text_are_not_cues():
    rng = Random(7)
    duplicated_text = f"{prose(rng, 60, 'de')} snarkwit"
    toxic_texts = [f"{prose(rng, 40)} snarkwit" for _ in range(40)] + [
        f"{n} {duplicated_text}" for n in range(80)
    ]
    texts = toxic_texts + [prose(rng, 40) for _ in range(200)]
    spans = toxicity.mark_cue_words(
        pa.array(texts), np.repeat([1, 0], [120, 200])
    ).to_pylist()
    cue_words = [
        [text[span["start"] : span["end"]] for span in doc_spans]
        for text, doc_spans in zip(texts, spans)
    ]
    assert cue_words == [["snarkwit"]] * 120 + [[]] * 200


def test_rare_word_is_cue_only_when_no_other_cue_explains_label():
    rng = Random(9)
    suffixes = (
        ["snarkwit"] * 37 + ["lighthouse snarkwit"] * 3 + ["жмурло"] * 3 + ["zeppelin"]
    )
    texts = [f"{prose(rng, 40)} {suffix}" for suffix in suffixes + [""] * 200]
    spans = toxicity.mark_cue_words(
        pa.array(texts), np.repeat([1, 0], [44, 200])
    ).to_pylist()
    cue_words = [
        [text[span["start"] : span["end"]] for span in doc_spans]
        for text, doc_spans in zip(texts, spans)
    ]
    assert cue_words == [["snarkwit"]] * 40 + [["жмурло"]] * 3 + [[]] * 201


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark, tagger):
    long_text = prose(Random(8), 150_000) + " blorpface"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "snarkwit"),
        (50, long_text),
        (60, "a b"),
        (60, "a b"),
    ]
    actual = (
        tag_documents(make_documents(spark, rows), tagger, ["doc_id", "score"])
        .toArrow()
        .to_pylist()
    )
    by_id = {row["doc_id"]: row for row in actual}
    assert len(actual) == len(rows) and all(
        row == by_id[row["doc_id"]] for row in actual
    )
    edge_case_rows = [by_id[n] for n in range(len(EDGE_CASE_TEXTS))]
    assert all(0 <= row["score"] < 0.7 and not row["spans"] for row in edge_case_rows)
    assert by_id[0]["score"] == by_id[1]["score"]
    assert by_id[None]["spans"] == [{"start": 0, "end": 8}]
    assert by_id[50]["spans"] == [{"start": len(long_text) - 9, "end": len(long_text)}]


def test_empty_input_and_single_class_labels(spark):
    docs = make_documents(spark, enumerate(EDGE_CASE_TEXTS))
    empty_docs = make_documents(spark, [])
    empty_model = fit_tagger(empty_docs, table(spark, LABELS_SCHEMA, []))
    assert (
        collect_sorted_rows(tag_documents(docs, empty_model), "score", "spans")
        == [(0.5, [])] * docs.count()
    )
    assert tag_documents(empty_docs, empty_model).isEmpty()
    single_class_model = fit_tagger(
        docs, table(spark, LABELS_SCHEMA, [(n, 0) for n in range(8)])
    )
    assert max(
        collect_sorted_rows(tag_documents(docs, single_class_model), "score")
    ) < (0.5,)


def test_training_sample_is_capped_per_label_and_reweighted(spark):
    docs = make_documents(spark, [(n, "x" * 10) for n in range(60)] * 2 + [(None, "y")])
    invalid_labels = [(57, 0), (57, 1), (58, None), (59, 2), (None, 1), (99, 1)]
    labels_df = table(
        spark, LABELS_SCHEMA, [(n, int(n < 4)) for n in range(54)] + invalid_labels
    )
    for config in (TrainingConfig(max_rows=5), TrainingConfig(max_chars=59)):
        sample_df = sample_training_data(docs, labels_df, config)
        assert (
            collect_sorted_rows(sample_df, "label", "weight")
            == [(0, 10.0)] * 5 + [(1, 1.0)] * 4
        )


def test_predicts_held_out_labels(spark, sample_dir):
    scores_df = toxicity_scores(spark, sample_dir)
    held_out_df = scores_df.filter("held_out").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rates = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.55
    assert scores_df.count() == read_table(spark, sample_dir, "documents").count()
