"""Language identification using unigram models over a shared public subword vocabulary.

Each language has its own probability for every piece. A text's likelihood under a language is the
sum over all its segmentations, computed with the forward algorithm. Pieces never cross word
boundaries, so the sum factorizes over words and each distinct word in a batch is scored only once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwarden.llm.batches import (
    Columns,
    chunk_ranges_by_size,
    expand_texts,
    map_batches,
    map_texts,
)
from fleetwarden.llm.lattice import Lattice, Pieces
from fleetwarden.llm.words import group_sums, counts_to_offsets, tokenize_lowercase
from fleetwarden.sources.scratch import materialize

UNDETERMINED = "und"

# Probability mass spread uniformly within each language, so that no piece has zero probability.
_SMOOTHING = 0.01
# Size limit per lattice: total word bytes times the number of languages scored.
_LATTICE_SIZE = 1 << 17
# Size limit per batch: text bytes times languages. Tokenizing costs as much as several languages.
_BATCH_SIZE = 16 << 20
# A text's language mixture has converged once no weight changes by more than this per iteration.
_MIXTURE_TOLERANCE = 5e-5
# Words longer than this many bytes are scored in blocks, which gives the same likelihood faster.
_LONG_WORD_THRESHOLD = 1024


def _build_lattices(
    words: pa.Array, pieces: Pieces, max_bytes: int
) -> Iterator[tuple[slice, Lattice]]:
    for start, end in chunk_ranges_by_size(
        pc.binary_length(words).to_numpy(), max_bytes
    ):
        yield slice(start, end), Lattice(words[start:end], pieces)


def _estimate_mixture_weights(odds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate mixture weights, shape (languages, texts), from per-word likelihood ratios."""
    weights = np.full((len(odds), len(counts)), 1 / len(odds), odds.dtype)
    active = np.flatnonzero(counts)
    counts = counts[counts > 0]
    while len(active):
        previous = weights[:, active]
        mixture = np.einsum("lw,lw->w", odds, np.repeat(previous, counts, axis=1))
        gradients = np.add.reduceat(
            odds / mixture, counts_to_offsets(counts)[:-1], axis=1
        )
        weights[:, active] = previous * gradients / counts
        unconverged = (
            np.abs(weights[:, active] - previous).max(axis=0) > _MIXTURE_TOLERANCE
        )
        if not unconverged.all():
            odds = odds.compress(np.repeat(unconverged, counts), axis=1)
            active = active[unconverged]
            counts = counts[unconverged]
    return np.minimum(weights, 1)


@dataclass(frozen=True)
class LanguageModel:
    """Unigram model with a log probability for each piece (rows) and language (columns)."""

    pieces: Pieces
    languages: tuple[str, ...]
    log_p: np.ndarray

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return log likelihoods with shape (languages, words)."""
        is_long = pc.binary_length(words).to_numpy() > _LONG_WORD_THRESHOLD
        result = np.empty((len(self.languages), len(words)))
        short_idx = np.flatnonzero(~is_long)
        max_bytes = max(_LATTICE_SIZE // len(self.languages), 1)
        for chunk, lattice in _build_lattices(
            words.take(short_idx), self.pieces, max_bytes
        ):
            log_alpha = lattice.forward(self.log_p.take(lattice.piece, axis=0))
            result[:, short_idx[chunk]] = log_alpha[lattice.last_cuts].T
        for i in np.flatnonzero(is_long):
            lattice = Lattice(words[i : i + 1], self.pieces)
            result[:, i] = lattice.long_word_total(self.log_p)
        return result

    def predict(self, texts: pa.Array) -> Columns:
        """Predict each text's language and its mixture weight from the lowercased letters."""
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        words = tokenize_lowercase(texts, digits=False)
        codes, uniques = pd.factorize(words.hashes())
        unique_idx = np.empty(len(uniques), np.int64)
        unique_idx[codes] = np.arange(len(codes))
        word_log_p = self.log_likelihoods(words.spelled(unique_idx))
        best = np.argmax(
            [group_sums(row.take(codes), words.counts) for row in word_log_p], axis=0
        )
        odds = np.exp(word_log_p - word_log_p.max(axis=0)).astype(np.float32)
        score = _estimate_mixture_weights(odds.take(codes, axis=1), words.counts)[
            best, np.arange(len(texts))
        ]
        has_letter = pc.match_substring_regex(texts, r"\pL")
        language = pc.if_else(
            has_letter, pa.array(self.languages).take(best), UNDETERMINED
        )
        return [language, pc.if_else(has_letter, score.round(4), 0)]


def _extract_words(texts: pa.Array) -> tuple[np.ndarray, Columns]:
    words = tokenize_lowercase(texts, digits=False)
    text_idx = np.repeat(np.arange(len(texts)), words.counts)
    return text_idx, [words.spelled(np.arange(len(text_idx)))]


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one expectation-maximization step, updating the model from expected piece counts."""
    shape = model.log_p.shape

    def compute_expected_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(model.log_p.size)
        for batch in batches:
            language_idx = batch["language"].to_numpy()
            frequencies = batch["count"].to_numpy()
            for chunk, lattice in _build_lattices(
                batch["word"], model.pieces, _LATTICE_SIZE
            ):
                word_idx = lattice.word_at[lattice.end]
                flat_idx = lattice.piece * shape[1] + language_idx[chunk][word_idx]
                log_p = model.log_p.take(flat_idx)
                posteriors = lattice.edge_shares(
                    log_p, lattice.forward(log_p[:, None])[:, 0]
                )
                np.add.at(counts, flat_idx, posteriors * frequencies[chunk][word_idx])
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_batches(
        word_counts, compute_expected_counts, "cell bigint, n double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(shape)
    counts.put(totals["cell"].to_numpy(), totals["n"].to_numpy())
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    return replace(
        model, log_p=np.log((1 - _SMOOTHING) * probs + _SMOOTHING / shape[0])
    )


def fit_language_model(
    docs: DataFrame,
    pieces: Pieces,
    docs_per_language: int = 2000,
    tolerance: float = 0.01,
) -> LanguageModel:
    """Fit piece probabilities on the documents with non-null `text` and `lang`.

    Languages with more than `docs_per_language` documents are downsampled by hash to about that
    many whole documents. Training stops when an iteration gains less than `tolerance` nats per
    piece in every language. If there is no labelled text, the model has no languages.

    Any number of languages is supported, but the model is sent to every task and takes 8 bytes per
    piece per language.
    """
    labelled = docs.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    doc_counts = dict(labelled.groupBy("lang").count().collect())
    languages = tuple(sorted(doc_counts))
    uniform_log_p = np.full((pieces.size, len(languages)), -np.log(pieces.size))
    model = LanguageModel(pieces, languages, uniform_log_p)
    if not languages:
        return model

    language_idx = (F.array_position(F.lit(list(languages)), F.col("lang")) - 1).cast(
        "int"
    )
    n_docs = F.lit([doc_counts[name] for name in languages])[language_idx]
    sample = labelled.where(
        F.pmod(F.xxhash64("doc_id", "text"), n_docs) < docs_per_language
    )
    sample = sample.select(language_idx.alias("language"), "text")
    words = expand_texts(sample, _extract_words, "word binary", ["language"])
    word_counts = materialize(
        words.groupBy("language", "word").count(), "language-words"
    )
    while True:
        previous = model
        model = _run_em_step(model, word_counts)
        gain = (np.exp(model.log_p) * (model.log_p - previous.log_p)).sum(axis=0)
        if gain.max() < tolerance:
            return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict the most likely language of each row's full text as `lang_pred`, with a `score`.

    The score is the estimated fraction of the text's words in that language. The posterior
    probability would be uninformative, because it saturates at 1 for any long text, even a mixed one.

    Null texts and texts without letters get `und` and 0, as do all texts if the model has no
    languages. Ties go to the first language alphabetically. No shuffle is required.
    """
    batch_bytes = _BATCH_SIZE // max(len(model.languages), 8)
    schema = "lang_pred string, score double"
    return map_texts(docs, model.predict, schema, keep, batch_bytes=batch_bytes)
