"""A fastText-style text classifier over learned subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into buckets, each with an embedding. A text is
represented by the mean of its feature embeddings, which a softmax layer maps to class
probabilities. Both are trained jointly by stochastic gradient descent on a bounded sample.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwarden.llm.batches import chunk_ranges_by_size, map_texts
from fleetwarden.llm.words import (
    GOLDEN_RATIO_64,
    group_sums,
    ngram_hashes,
    counts_to_offsets,
    concat_ranges,
    split_words,
)
from fleetwarden.operators.keyed import latest_per_key

_CHAR_NGRAMS = (2, 3, 4)
_N_CLASSES = 2
# Early stopping measures improvement over this many epochs, because per-epoch loss is noisy.
_PATIENCE = 3
_BATCH_BYTES = 1 << 18


def _feature_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the hashes of all texts and the feature count per text."""
    words = split_words(texts)
    hashes = words.hashes()
    yield hashes, words.counts

    # All repeated-word bigrams share one feature, so repetition is detected even for unseen words.
    bigrams, n_bigrams = ngram_hashes(hashes, words.counts, 2)
    starts = concat_ranges(counts_to_offsets(words.counts)[:-1], n_bigrams)
    yield np.where(
        hashes[starts] == hashes[starts + 1], GOLDEN_RATIO_64, bigrams
    ), n_bigrams

    padded = [f" {text} " if text else "" for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    ngrams = code_points * GOLDEN_RATIO_64
    in_bounds = np.ones(len(code_points), bool)
    for n in range(2, max(_CHAR_NGRAMS) + 1):
        ngrams = (ngrams[:-1] + code_points[n - 1 :]) * GOLDEN_RATIO_64
        in_bounds[(np.cumsum(lengths) - n + 1)[lengths >= n - 1]] = False
        if n in _CHAR_NGRAMS:
            yield ngrams[in_bounds[: len(ngrams)]], np.maximum(lengths - n + 1, 0)


def _extract_features(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for hashes, counts in _feature_hashes(texts):
        yield (hashes >> (64 - bucket_bits)).view(np.int64), counts


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits, model hyperparameters and the stopping criterion.

    The sample has at most `max_rows` untruncated texts totaling at most `max_chars` characters,
    selected by id hash. Training stops when the loss improves by less than `tolerance` per epoch.
    """

    max_rows: int = 5000
    max_chars: int = 20_000_000
    bucket_bits: int = 18
    dimensions: int = 8
    vector_rate: float = 100.0
    layer_rate: float = 0.05
    tolerance: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """Model parameters: one embedding per bucket, and the softmax layer's weights and bias."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @property
    def bucket_bits(self) -> int:
        """The number of hash bits used to select a feature's bucket."""
        return len(self.embeddings).bit_length() - 1


def build_feature_bags(
    texts: pa.Array, bucket_bits: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct feature buckets and their relative frequencies."""
    bags = []
    for start, end in chunk_ranges_by_size(
        pc.binary_length(texts).to_numpy(), _BATCH_BYTES
    ):
        features_by_type = _extract_features(texts[start:end], bucket_bits)
        for text_features in zip(
            *(np.split(buckets, np.cumsum(n)[:-1]) for buckets, n in features_by_type)
        ):
            buckets, counts = np.unique(
                np.concatenate(text_features), return_counts=True
            )
            bags.append(
                (buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32))
            )
    return bags


def train(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> SubwordClassifier:
    """Fit a classifier with SGD. With no training texts, the model scores every text 0.5."""
    rng = np.random.default_rng(config.seed)
    # Initialize embeddings to zero so that features unseen in training carry no signal.
    embeddings = np.zeros((1 << config.bucket_bits, config.dimensions), np.float32)
    weights = rng.normal(size=(config.dimensions, _N_CLASSES)).astype(np.float32)
    weights -= weights.mean(axis=1, keepdims=True)
    weights /= np.linalg.norm(weights, axis=0)
    bias = np.zeros(_N_CLASSES, np.float32)
    bags = build_feature_bags(texts, config.bucket_bits)
    losses = [np.inf] * _PATIENCE
    for epoch in count(1):
        decay, loss = epoch**-0.5, 0.0
        for index in rng.permutation(len(bags)):
            (buckets, frequencies), label = bags[index], labels[index]
            vectors = embeddings.take(buckets, axis=0)
            mean = frequencies @ vectors
            error = _softmax(mean @ weights + bias)
            loss -= np.log(max(error[label], 1e-30)) / len(bags)
            error[label] -= 1
            error *= decay
            # Each embedding contributes little to the mean and needs a high learning rate, unless
            # the text has few features.
            vector_rate = 1 / max(1 / config.vector_rate, frequencies @ frequencies)
            embeddings[buckets] = vectors - np.outer(
                vector_rate * frequencies, weights @ error
            )
            weights -= config.layer_rate / (1 + mean @ mean) * np.outer(mean, error)
            bias -= config.layer_rate * error
        if not losses[-_PATIENCE] - loss >= _PATIENCE * config.tolerance:
            return SubwordClassifier(embeddings, weights, bias)
        losses.append(loss)


def sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return the `text` and `label` of sampled documents, ordered deterministically by id hash."""
    valid_labels = labels.filter(F.col("label").isin(0, 1)).groupBy("doc_id")
    label_ranges = valid_labels.agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    matched_labels = label_ranges.filter("label = highest").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = matched_labels.orderBy(*sort_keys).limit(config.max_rows)
    texts = docs.select(
        "doc_id", F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    )
    sample = latest_per_key(
        texts.join(F.broadcast(sampled_labels), "doc_id"), ["doc_id"], "text"
    )
    eligible_length = F.when(F.length("text") <= config.max_chars, F.length("text"))
    cumulative_chars = F.sum(eligible_length).over(Window.orderBy(*sort_keys))
    sample = sample.withColumn(
        "fits", eligible_length.isNotNull() & (cumulative_chars <= config.max_chars)
    )
    return (
        sample.filter("fits")
        .orderBy(*sort_keys)
        .select("text", F.col("label").cast("int"))
    )


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordClassifier:
    """Train a classifier on documents whose `doc_id` has a `label` of 0 or 1.

    Null and other labels are ignored, as are ids that are null, have conflicting labels or match no
    document. If several texts share an id, the lexicographically greatest is used.
    """
    sample = sample_training_data(docs, labels, config).toArrow()
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy(), config)


def score_documents(
    docs: DataFrame, model: SubwordClassifier, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute each row's `score`, the probability of label 1 given its full text.

    A null or empty text has no features and is scored from the bias alone. No shuffle is needed.
    """
    # The layer is linear, so apply it once per embedding instead of to each text's mean.
    log_odds = model.embeddings.astype(float) @ (
        model.weights[:, 1] - model.weights[:, 0]
    )
    bias = float(model.bias[1] - model.bias[0])
    bucket_bits = model.bucket_bits

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        total, n_features = np.zeros((2, len(texts)))
        for buckets, counts in _extract_features(texts, bucket_bits):
            total += group_sums(log_odds.take(buckets), counts)
            n_features += counts
        return [(1 + np.tanh((total / np.maximum(n_features, 1) + bias) / 2)) / 2]

    return map_texts(docs, score_batch, "score double", keep, batch_bytes=_BATCH_BYTES)
