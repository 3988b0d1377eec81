"""Quality filters that reject documents that are too short, too repetitive, or perplexity outliers."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.llm.batches import Columns, map_texts
from fleetwarden.llm.kneser_ney import (
    BigramModel,
    fit_bigram_model,
    aggregate_perplexity,
    compute_text_costs,
)
from fleetwarden.llm.words import (
    GOLDEN_RATIO_64,
    group_sums,
    ngram_hashes,
    counts_to_offsets,
    concat_ranges,
    to_raw_bytes,
    split_words,
)
from fleetwarden.operators.bloom import bloom_predicate
from fleetwarden.operators.keyed import MANY_SALTS, lookup_join
from fleetwarden.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_METRICS_SCHEMA = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
# Perplexity and band column names for the full model and for the lower-order (backoff) model.
_PERPLEXITY_COLUMNS = "perplexity", "lower_band", "upper_band"
_BACKOFF_COLUMNS = "backoff_perplexity", "backoff_lower_band", "backoff_upper_band"
# Maximum ratio between the two quartiles' distances from the median.
_MAX_SKEW = 2
_REPEAT_WINDOW_WORDS = 3
# Small enough for the hash table of a batch's n-grams to fit in the CPU cache.
_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    A document needs at least `min_words` words, with at most `max_repeat_percent` of them in
    repeated n-grams. Its log perplexity must be within `spreads` interquartile ranges of its
    language's quartiles. Unlike a fixed percentile, this rejects nothing in a corpus without
    outliers. The band always covers `median / least_ratio` to `median * least_ratio`, which
    protects languages with few documents. Backoff perplexity bands are computed the same way.

    The full model memorizes heavily duplicated texts, but the backoff model does not. With
    `spare_copies`, a text whose perplexity is too low only under the full model is therefore kept.
    Otherwise every copy would be dropped before deduplication could retain one.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    spreads: float = 2.0
    least_ratio: float = 2.0
    spare_copies: bool = True


def _compute_batch_metrics(texts: pa.Array) -> Columns:
    words = split_words(texts)
    data, offsets = to_raw_bytes(texts)
    n_continuation_bytes = np.diff(
        np.searchsorted(np.flatnonzero(data & 0xC0 == 0x80), offsets)
    )

    ngrams, n_ngrams = ngram_hashes(words.hashes(), words.counts, _REPEAT_WINDOW_WORDS)
    text_salts = np.repeat(
        np.arange(len(texts), dtype=np.uint64) * GOLDEN_RATIO_64, n_ngrams
    )
    starts = concat_ranges(counts_to_offsets(words.counts)[:-1], n_ngrams)
    starts = starts[pd.Series(ngrams + text_salts).duplicated(keep=False).to_numpy()]
    is_repeat = np.zeros(len(words.starts), np.int64)
    is_repeat[starts[:, None] + np.arange(_REPEAT_WINDOW_WORDS)] = 1

    encoded = texts.cast(pa.large_binary()).to_pylist()
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in encoded
    )
    return [
        words.counts,
        group_sums(words.lengths, words.counts) - n_continuation_bytes,
        [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        group_sums(is_repeat, words.counts),
    ]


def compute_text_metrics(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute the following metrics for each text, splitting words on ASCII whitespace:

    - `n_words` and `word_chars`: the number of words and their total code points;
    - `n_symbols`: the number of characters that appear in SYMBOLS;
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: the number of words covered by a trigram that repeats within the text.
    """
    return map_texts(
        docs, _compute_batch_metrics, _METRICS_SCHEMA, keep, batch_bytes=_BATCH_BYTES
    )


def _with_variants(docs: DataFrame) -> DataFrame:
    """Add a `variant` hash to distinguish texts sharing an id. Most other rows get 0 to save space."""
    duplicate_ids = materialize(
        docs.groupBy("doc_id").count().where("count > 1"), "shared-ids"
    )
    variant = F.when(
        bloom_predicate(duplicate_ids, ["doc_id"]), F.xxhash64("text")
    ).otherwise(0)
    return docs.select("doc_id", "text", "lang", variant.alias("variant"))


def _bands(
    rules: QualityRules, perplexity_col: str, lower_col: str, upper_col: str
) -> list[Column]:
    # Rounding keeps each language's histogram small enough to compute exact quartiles from it.
    quartiles = F.percentile(F.round(F.log(perplexity_col), 3), [0.25, 0.5, 0.75])
    q1, median, q3 = (quartiles[i] for i in range(3))
    # A large duplicate group can dominate a quartile, so clamp each one relative to the other.
    max_distance = _MAX_SKEW * F.least(median - q1, q3 - median)
    q1 = F.greatest(q1, median - max_distance)
    q3 = F.least(q3, median + max_distance)
    margin = rules.spreads * (q3 - q1)
    min_half_width = F.log(F.lit(rules.least_ratio))
    return [
        F.exp(F.least(q1 - margin, median - min_half_width)).alias(lower_col),
        F.exp(F.greatest(q3 + margin, median + min_half_width)).alias(upper_col),
    ]


def compute_perplexity_bands(
    scored: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The bands of each `lang`, from every row's `perplexity` and `backoff_perplexity`."""
    return scored.groupBy("lang").agg(
        *_bands(rules, *_PERPLEXITY_COLUMNS), *_bands(rules, *_BACKOFF_COLUMNS)
    )


def _is_in_bands(rules: QualityRules) -> Column:
    perplexity, lower, upper = map(F.col, _PERPLEXITY_COLUMNS)
    backoff, *backoff_bands = map(F.col, _BACKOFF_COLUMNS)
    in_band = (
        perplexity <= upper if rules.spare_copies else perplexity.between(lower, upper)
    )
    return (in_band & backoff.between(*backoff_bands)).eqNullSafe(True)


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: BigramModel | None = None,
) -> DataFrame:
    """Compute METRIC_COLUMNS, `base_failed` and `kept` for each (`doc_id`, `text`, `lang`) row.

    These are followed by `perplexity`, the language's `lower_band` and `upper_band`, and the same
    three columns for the backoff model, prefixed with `backoff_`. Bands are computed from all
    documents that pass the base rules, and their bounds are inclusive. If no model is given, one
    is fitted on `docs`.

    A null text has no words and no perplexity, and is rejected. A null `lang` is treated as a
    separate language. Rows with the same id, including a null id, share one `perplexity`
    aggregated over their texts.
    """
    model = model or fit_bigram_model(docs)
    n_words = F.col("n_words")
    exceeds_repeat_limit = (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    docs = _with_variants(docs)
    metrics = compute_text_metrics(docs, ["doc_id", "lang", "variant"]).withColumns(
        {
            "base_failed": (n_words < rules.min_words) | exceeds_repeat_limit,
            "id": F.struct("doc_id"),
        }
    )
    # Wrap the join key in a struct to make the join null-safe.
    costs = materialize(compute_text_costs(docs, model), "text-costs").withColumn(
        "id", F.struct("doc_id")
    )
    perplexities = costs.groupBy("id").agg(
        aggregate_perplexity("cost").alias("perplexity")
    )
    backoff = aggregate_perplexity("backoff_cost").alias("backoff_perplexity")
    metrics = metrics.join(
        costs.groupBy("id", "variant").agg(backoff), ["id", "variant"]
    )
    scored = materialize(
        metrics.join(perplexities, "id").drop("id", "variant"), "perplexities"
    )
    language_key = F.struct("lang").alias("language")
    bands = compute_perplexity_bands(scored.where("NOT base_failed"), rules)
    bands = materialize(bands.select(language_key, "*").drop("lang"), "bands")
    result = scored.select("*", language_key)
    result = lookup_join(
        result, bands, ["language"], "left", spread_by=["doc_id"], salts=MANY_SALTS
    )
    is_kept = (~F.col("base_failed") & _is_in_bands(rules)).alias("kept")
    return result.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        is_kept,
        *_PERPLEXITY_COLUMNS,
        *_BACKOFF_COLUMNS,
    )
