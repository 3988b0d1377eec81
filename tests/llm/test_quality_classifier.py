"""Test the subword quality classifier on held-out texts. Low-quality examples are synthetic."""

from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fleetwarden.llm import quality_classifier
from fleetwarden.llm.quality_classifier import (
    TrainingConfig,
    build_feature_bags,
    fit_classifier,
    score_documents,
    train,
    sample_training_data,
)
from fleetwarden.llm.queries import quality_scores
from fleetwarden.llm.tables import held_out, read_table
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, prose, table
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, label int"


def example(rng, label):
    words = prose(rng, 60).split()
    if label:
        return " ".join(words)
    return rng.choice(
        ["$$$ ".join(words), " ".join(word for word in words[:12] for _ in range(5))]
    )


def test_tolerates_label_noise_and_scores_mean_embedding(spark):
    rng = Random(1)
    labels = [int(n % 4 > 0) for n in range(400)]
    texts = [example(rng, label) for label in labels] + [
        prose(rng, 100_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = make_documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])])
    noisy_labels = [(n, label ^ (n % 37 == 0)) for n, label in enumerate(labels[:300])]
    model = fit_classifier(docs, table(spark, LABELS_SCHEMA, noisy_labels))
    null_id_score, duplicate_score, *scores = [
        score for _, score in collect_sorted_rows(score_documents(docs, model))
    ]
    assert np.mean((np.array(scores[300:400]) > 0.5) == labels[300:]) >= 0.97
    assert scores[400] > 0.5 and null_id_score == duplicate_score == scores[0]

    bags = build_feature_bags(
        pa.array([text or "" for text in texts]), model.bucket_bits
    )
    logits = (
        np.array([freqs @ model.embeddings[buckets] for buckets, freqs in bags])
        @ model.weights
        + model.bias
    )
    assert scores == pytest.approx(
        np.exp(logits[:, 1]) / np.exp(logits).sum(axis=1), abs=1e-4
    )


def test_features_match_pure_python_reference():
    def compute_frequencies(text):
        words, padded = text.split(), f" {text} "
        counts = Counter(
            [*zip(words), *(a != b and (a, b) for a, b in pairwise(words))]
        )
        counts.update(
            padded[i : i + n] for n in (2, 3, 4) for i in range(len(padded) - n + 1)
        )
        return {feature: n / counts.total() for feature, n in counts.items()}

    def compute_dot_products(bags):
        return [
            sum(left[key] * right.get(key, 0) for key in left)
            for left in bags
            for right in bags
        ]

    texts = ["a", "a a b b", "b a\té😀", *(prose(Random(n), 12) for n in range(5))]
    hashed_bags = [dict(zip(*bag)) for bag in build_feature_bags(pa.array(texts), 30)]
    assert compute_dot_products(hashed_bags) == pytest.approx(
        compute_dot_products([*map(compute_frequencies, texts)]), rel=1e-5
    )


def test_training_step_follows_negative_numerical_gradient(monkeypatch):
    def train_for_steps(n_steps):
        monkeypatch.setattr(quality_classifier, "_PATIENCE", n_steps - 1)
        model = train(
            texts,
            np.array([1]),
            TrainingConfig(bucket_bits=4, dimensions=3, tolerance=9),
        )
        return [
            param.astype(float)
            for param in (model.embeddings, model.weights, model.bias)
        ]

    def loss(embeddings, weights, bias):
        logits = freqs @ embeddings[buckets] @ weights + bias
        return np.logaddexp(*logits) - logits[1]

    texts = pa.array(["one two three"])
    ((buckets, freqs),), params = build_feature_bags(texts, 4), train_for_steps(2)
    for param, updated_param in zip(params, train_for_steps(3)):
        grad = np.zeros_like(param)
        base_loss = loss(*params)
        for index in np.ndindex(param.shape):
            param[index] += 1e-7
            grad[index] = loss(*params) - base_loss
            param[index] -= 1e-7
        step = param - updated_param
        assert step / np.abs(step).max() == pytest.approx(
            grad / np.abs(grad).max(), abs=0.01
        )


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    docs = make_documents(
        spark, [(n, f"text {n:05}") for n in range(100)] + [(100, "x" * 500)] * 2
    )
    invalid_labels = [(1, None), (2, 7), (3, 0), (3, 1), (None, 1), (999, 1)]
    labels = table(spark, LABELS_SCHEMA, [(0, 1), (0, 1), (100, 0), *invalid_labels])
    assert collect_sorted_rows(
        sample_training_data(docs, labels, TrainingConfig(max_chars=99))
    ) == [("text 00000", 1)]
    labels = table(spark, LABELS_SCHEMA, [(n, 1) for n in range(100)])
    assert sample_training_data(docs, labels, TrainingConfig(max_rows=30)).count() == 30
    assert (
        sample_training_data(
            docs, labels, TrainingConfig(max_rows=30, max_chars=205)
        ).count()
        == 20
    )


def test_empty_training_set_scores_one_half(spark):
    model = fit_classifier(make_documents(spark, []), table(spark, LABELS_SCHEMA, []))
    assert collect_sorted_rows(
        score_documents(make_documents(spark, [(1, "a b")]), model)
    ) == [(1, 0.5)]
    assert score_documents(make_documents(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_table(spark, sample_dir, "labels")
    scores = quality_scores(spark, sample_dir)
    held_out_pdf = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() >= 0.95

    flipped_labels = labels.withColumn(
        "quality", labels.quality.bitwiseXOR(held_out().cast("int"))
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_sorted_rows(quality_scores(spark, tmp_path)) == collect_sorted_rows(
        scores
    )
