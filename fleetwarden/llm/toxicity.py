"""Toxic span detection and document scoring with a token-level conditional random field (CRF).

The CRF is trained on texts with annotated toxic spans. When only document labels are available,
`mark_cue_words` derives the annotations. The CRF's marginals determine the toxic spans, and a
logistic link maps the sum of their squares to a document score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwarden.llm import chain_crf
from fleetwarden.llm.batches import chunk_ranges_by_size, map_texts
from fleetwarden.llm.words import (
    GOLDEN_RATIO_64,
    TokenizedBatch,
    group_sums,
    mix64,
    ngram_hashes,
    counts_to_offsets,
    tokenize_lowercase,
)
from fleetwarden.operators.keyed import latest_per_key

SPANS_SCHEMA = "array<struct<start: long, end: long>>"

_WEIGHT_BITS = 19
_BATCH_BYTES = 1 << 19
# Token prefixes of these byte lengths are used as features, so inflected forms share weights.
_STEM_BYTES = (4, 5, 6, 7, 8)
# A strong cue is 10x more frequent in toxic documents, with a likelihood ratio of 100,000 or more.
_CUE_LIFT = 10
_SURE_STRENGTH = np.float32(np.log(100_000))
# A candidate cue occurs in no clean document and in at least this many toxic ones.
_POSSIBLE_CUE_DOCS = 3
_DEDUP_MINHASHES = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the tagger.

    The sample has at most `max_rows` documents and `max_chars` characters per label, selected by a
    hash of the id. Texts are never truncated.
    """

    max_rows: int = 2000
    max_chars: int = 6_000_000
    rate: float = 0.5
    tolerance: float = 0.01


@dataclass(frozen=True)
class ToxicityTagger:
    """The CRF, and the weights that map `_pool_token_marginals` to the log-odds of label 1."""

    field: chain_crf.ChainCrf
    link: np.ndarray


def _hash_tokens_and_prefixes(tokens: TokenizedBatch) -> Iterator[np.ndarray]:
    """Yield 64-bit hashes of the full tokens, then of their prefixes."""
    yield tokens.hashes()
    padded = np.concatenate([tokens.data, np.zeros(8, np.uint8)])
    prefixes = np.ndarray(len(tokens.data), "<u8", padded, strides=(1,))[tokens.starts]
    for n_bytes in _STEM_BYTES:
        yield mix64(
            prefixes << (64 - 8 * np.minimum(tokens.lengths, n_bytes).view(np.uint64))
        )


def extract_token_features(tokens: TokenizedBatch) -> list[np.ndarray]:
    """Return hashed feature indices for each token, its prefixes, its neighbours and the bias."""
    form_hashes = [*_hash_tokens_and_prefixes(tokens)]
    has_prev = chain_crf.has_previous_token(tokens.counts)
    prev_hashes = np.roll(form_hashes[0], 1) * has_prev
    next_hashes = np.roll(form_hashes[0] * has_prev, -1)
    feature_hashes = [
        *form_hashes,
        prev_hashes,
        next_hashes,
        np.zeros_like(prev_hashes),
    ]
    return [
        (((hashes + np.uint64(salt)) * GOLDEN_RATIO_64) >> (64 - _WEIGHT_BITS)).astype(
            np.int32
        )
        for salt, hashes in enumerate(feature_hashes)
    ]


def _to_char_offsets(tokens: TokenizedBatch, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert batch byte offsets to code point offsets, which `tokenize_lowercase` preserves."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero(tokens.data & 0xC0 == 0x80), byte_offsets
    )


def _tags_to_spans(
    texts: pa.Array, tokens: TokenizedBatch, tags: np.ndarray
) -> pa.Array:
    """Merge consecutive tagged tokens into code point spans for each text."""
    continues = tags & np.roll(tags, 1) & chain_crf.has_previous_token(tokens.counts)
    first = np.flatnonzero(tags & ~continues)
    last = np.flatnonzero(tags & ~np.roll(continues, -1))
    list_offsets = np.searchsorted(first, counts_to_offsets(tokens.counts))
    text_starts = counts_to_offsets(pc.utf8_length(texts).to_numpy())[:-1].repeat(
        np.diff(list_offsets)
    )
    bounds = tokens.starts[first], tokens.starts[last] + tokens.lengths[last]
    columns = [
        pa.array(_to_char_offsets(tokens, bound) - text_starts) for bound in bounds
    ]
    flat_spans = pa.StructArray.from_arrays(columns, ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), flat_spans)


def _spans_to_tags(
    texts: pa.Array, tokens: TokenizedBatch, spans: pa.Array
) -> np.ndarray:
    """Flag the tokens that overlap a span in their text. Null and empty spans are ignored."""
    lengths = pc.utf8_length(texts).to_numpy()
    flat_spans = pc.list_flatten(spans)
    doc_idx = np.arange(len(texts)).repeat(
        pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    start, end = (pc.struct_field(flat_spans, name) for name in ("start", "end"))
    is_valid = pc.less(start, end).fill_null(False)
    doc_idx = doc_idx[is_valid.to_numpy(zero_copy_only=False)]
    bounds = (
        bound.filter(is_valid).to_numpy().clip(0, lengths[doc_idx])
        for bound in (start, end)
    )
    span_starts, span_ends = (
        np.sort(counts_to_offsets(lengths)[doc_idx] + bound) for bound in bounds
    )
    n_started = np.searchsorted(
        span_starts, _to_char_offsets(tokens, tokens.starts + tokens.lengths)
    )
    return n_started > np.searchsorted(
        span_ends, _to_char_offsets(tokens, tokens.starts), "right"
    )


def _is_first_occurrence(tokens: TokenizedBatch) -> np.ndarray:
    """Flag the texts that share no MinHash with an earlier text, i.e. are not near-duplicates."""
    trigrams, counts = ngram_hashes(tokens.hashes(), tokens.counts, 3, short_texts=True)
    nonempty_idx = np.flatnonzero(counts)
    n_first_seen = np.zeros(len(counts), int)
    for seed in np.arange(_DEDUP_MINHASHES, dtype=np.uint64):
        minhashes = np.minimum.reduceat(
            mix64(trigrams + seed), counts_to_offsets(counts)[nonempty_idx]
        )
        n_first_seen[nonempty_idx[np.unique(minhashes, return_index=True)[1]]] += 1
    return n_first_seen == _DEDUP_MINHASHES


def _cue_strengths(tokens: TokenizedBatch, labels: np.ndarray) -> np.ndarray:
    """Score each token's association with toxic documents, taking the max over it and its prefixes.

    The score is a log-likelihood ratio, or 0 if the token is neither a strong nor a candidate cue.
    """
    doc_idx = np.arange(len(labels)).repeat(tokens.counts)
    is_toxic = labels[doc_idx] == 1
    dedup_mask = _is_first_occurrence(tokens)[doc_idx]
    prior = (1 + (is_toxic & dedup_mask).sum()) / (2 + dedup_mask.sum())
    strengths = np.zeros(len(doc_idx), np.float32)
    for hashes in _hash_tokens_and_prefixes(tokens):
        vocab, term_idx = np.unique(hashes, return_inverse=True)
        pairs = np.sort((term_idx * len(labels) + doc_idx)[dedup_mask])
        pair_terms, pair_docs = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], max(len(labels), 1)
        )
        n_toxic, n_clean = (
            np.bincount(pair_terms[labels[pair_docs] == label], minlength=len(vocab))
            for label in (1, 0)
        )
        toxic_rate = (n_toxic / np.maximum(n_toxic + n_clean, 1)).clip(1e-9, 1 - 1e-9)
        llr = n_toxic * np.log(toxic_rate / prior) + n_clean * np.log(
            (1 - toxic_rate) / (1 - prior)
        )
        has_min_lift = n_toxic / prior >= _CUE_LIFT * n_clean / (1 - prior)
        is_strong = has_min_lift & (llr >= _SURE_STRENGTH)
        is_candidate = (n_toxic >= _POSSIBLE_CUE_DOCS) & (n_clean == 0)
        term_strengths = (llr * (is_strong | is_candidate)).astype(np.float32)
        np.maximum(strengths, term_strengths[term_idx], out=strengths)
    return strengths


def mark_cue_words(texts: pa.Array, labels: np.ndarray) -> pa.Array:
    """Derive span annotations from document-level labels.

    A strong cue is a word or prefix that occurs in toxic documents far more often than expected by
    chance. A toxic document without one was still labelled for a reason, so its highest-scoring
    word becomes a cue if it occurs in several toxic documents and no clean ones. This fallback
    catches rare insults and those in low-resource languages.

    Cue tokens are annotated only in toxic documents. Near-duplicates are counted once; otherwise
    every word of a heavily duplicated toxic text would become a cue.
    """
    tokens = tokenize_lowercase(texts)
    is_toxic = (labels == 1).repeat(tokens.counts)
    strengths = _cue_strengths(tokens, labels) * is_toxic
    max_per_doc = np.zeros(len(texts), "f4")
    np.maximum.at(max_per_doc, np.arange(len(texts)).repeat(tokens.counts), strengths)
    thresholds = np.minimum(max_per_doc, _SURE_STRENGTH).repeat(tokens.counts)
    hashes = tokens.hashes()
    cues = np.unique(hashes[(strengths > 0) & (strengths >= thresholds)])
    return _tags_to_spans(texts, tokens, np.isin(hashes, cues) & is_toxic)


def _pool_token_marginals(marginals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build document features. Squaring keeps small marginals from adding up in long clean text."""
    sum_sq = group_sums(marginals**2, counts)
    return np.stack(
        [np.ones(len(counts)), np.log1p(10 * sum_sq), np.log1p(counts / 100)], axis=1
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit logistic regression by damped Newton steps. A small L2 penalty keeps the fit finite."""
    coef = np.zeros(features.shape[1])
    l2_penalty = 0.05
    step = np.inf
    while np.abs(step).max() > 1e-6:
        scores = _sigmoid(features @ coef)
        gradient = features.T @ (sample_weights * (scores - labels)) + l2_penalty * coef
        hessian = features.T * (sample_weights * scores * (1 - scores)) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(coef)), gradient)
        coef -= step / (1 + np.abs(features @ step).max(initial=0))
    return coef


def train(
    sample: pa.Table, config: TrainingConfig = TrainingConfig()
) -> ToxicityTagger:
    """Train a tagger on a table of `text`, `label`, sample `weight` and optional `spans`."""
    texts = sample["text"].combine_chunks()
    labels = sample["label"].to_numpy()
    has_spans = "spans" in sample.column_names
    spans = (
        sample["spans"].combine_chunks() if has_spans else mark_cue_words(texts, labels)
    )
    sizes = pc.binary_length(texts).to_numpy()
    batches = []
    for start, end in chunk_ranges_by_size(
        sizes, min(_BATCH_BYTES, sizes.sum() // 16 + 1)
    ):
        tokens = tokenize_lowercase(texts[start:end])
        tags = _spans_to_tags(texts[start:end], tokens, spans[start:end])
        batches.append(
            chain_crf.TaggedBatch(extract_token_features(tokens), tokens.counts, tags)
        )
    crf = chain_crf.train(batches, 1 << _WEIGHT_BITS, config.rate, config.tolerance)
    doc_features = [np.empty((0, 3))] + [
        _pool_token_marginals(crf.marginals(features, counts).inside, counts)
        for features, counts, _ in batches
    ]
    coef = _fit_logistic_regression(
        np.concatenate(doc_features), labels, sample["weight"].to_numpy()
    )
    return ToxicityTagger(crf, coef)


def sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig, spans: str | None = None
) -> DataFrame:
    """Sample the rows for `train`, stratified by label because toxic documents are rare."""
    span_aggs = [F.max(F.col(spans).cast(SPANS_SCHEMA)).alias("spans")] if spans else []
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("label").cast("int").alias("label"),
            F.max("label").alias("highest"),
            *span_aggs,
        )
        .filter("label = highest")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    label_counts = dict(valid_labels.groupBy("label").count().collect())
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    toxic, clean = (
        valid_labels.filter(F.col("label") == label)
        .orderBy(*sort_keys)
        .limit(config.max_rows)
        for label in (1, 0)
    )
    texts = docs.select(
        "doc_id", F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    )
    sample = latest_per_key(
        texts.join(F.broadcast(toxic.union(clean)), "doc_id"), ["doc_id"], "text"
    )
    label_window = Window.partitionBy("label")
    n_chars = F.length("text")
    label_total = F.when(F.col("label") == 1, label_counts.get(1, 0)).otherwise(
        label_counts.get(0, 0)
    )
    return (
        sample.filter(n_chars <= config.max_chars)
        .withColumn("so_far", F.sum(n_chars).over(label_window.orderBy(*sort_keys)))
        .filter(F.col("so_far") <= config.max_chars)
        .withColumn("weight", label_total / F.count("*").over(label_window))
        .orderBy(F.hash("doc_id"), "doc_id")
        .drop("doc_id", "highest", "so_far")
    )


def fit_tagger(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    spans: str | None = None,
) -> ToxicityTagger:
    """Fit a tagger on documents whose `doc_id` has a `label` of 0 or 1, within `config`'s limits.

    If `spans` names a column of code point ranges in `labels`, the tokens that overlap a range are
    toxic. Otherwise `mark_cue_words` derives the spans. Null and other labels are ignored, as are
    ids that are null, have conflicting labels or match no document. If an id has several texts,
    the lexicographically greatest is used. With no labels, every text scores 0.5 and has no spans.
    """
    return train(sample_training_data(docs, labels, config, spans).toArrow(), config)


def tag_texts(texts: pa.Array, tagger: ToxicityTagger) -> list:
    """Compute the output columns of `tag_documents` for a batch of texts."""
    tokens = tokenize_lowercase(texts)
    marginals = tagger.field.marginals(
        extract_token_features(tokens), tokens.counts
    ).inside
    # Round because floating-point error depends on a text's position in the batch.
    scores = _sigmoid(
        _pool_token_marginals(marginals, tokens.counts) @ tagger.link
    ).round(9)
    expected_toxic = group_sums(marginals, tokens.counts).round(6)
    return [
        scores,
        tokens.counts,
        expected_toxic,
        _tags_to_spans(texts, tokens, marginals > 0.5),
    ]


def tag_documents(
    docs: DataFrame, tagger: ToxicityTagger, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute `score`, `n_tokens`, the `expected_toxic` token count and `spans` for each full text.

    Tokens are runs of letters and digits. A span is a run of tokens that each have a toxic
    probability above 0.5, given as zero-based code point offsets [`start`, `end`). A null or empty
    text has no spans and is scored by the intercept alone. No shuffle is required.
    """
    schema = f"score double, n_tokens long, expected_toxic double, spans {SPANS_SCHEMA}"
    return map_texts(
        docs,
        lambda texts: tag_texts(texts, tagger),
        schema,
        keep,
        batch_bytes=_BATCH_BYTES,
    )
