"""Detect benchmark items in training documents despite word substitutions, insertions or deletions.

Rare word n-grams of the items serve as *seeds*. Documents are joined to items on those seeds, and
the surrounding passage is then aligned with the full item. Matching ignores case and punctuation.
Skip-grams, which omit the second-to-last word, catch copies with no n consecutive matching words.

Rarity is measured on the benchmark rather than the corpus, where the seeds of an item that leaked
into a million pages would look common. The benchmark can be arbitrarily large: tasks receive only a
Bloom filter of its seeds, and only texts with a candidate match are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwarden.llm.alignment import MATCH, Alignment, align
from fleetwarden.llm.batches import (
    Columns,
    expand_texts,
    map_batches,
    map_texts,
    small_batches,
    with_text_last,
)
from fleetwarden.llm.tables import document_key
from fleetwarden.llm.words import (
    GOLDEN_RATIO_64,
    group_sums,
    mix64,
    counts_to_offsets,
    tokenize_lowercase,
    concat_ranges,
)
from fleetwarden.operators.bloom import (
    build_bloom_filter,
    might_contain,
    bloom_predicate,
)
from fleetwarden.operators.keyed import latest_per_key, lookup_join
from fleetwarden.sources.scratch import materialize

# A passage is aligned if it matches this many of an item's seeds, or all of them if it has fewer.
_MIN_SEED_MATCHES = 2
# Benchmark n-gram matches that start at most this many words apart form one quoted span.
_QUOTATION_GAP = 8
_ITEMS_PER_ROW = 1000


@dataclass(frozen=True)
class MatchingConfig:
    """Thresholds for seed selection and leak detection.

    An n-gram of `seed_words` words is a seed for every item that contains it, regardless of how
    many do, unless all its words are common. A word is common if it makes up `common_word_share` of
    the benchmark and occurs in `common_word_items` items per item containing the n-gram, so a
    shared passage does not make its own words common. N-grams of common words are also used when an
    item, or any `least_words` consecutive words, would otherwise have too few seeds, so exact
    copies of those are always aligned.

    A seed shared by more than `rare_items` items, such as one from a question template, matches an
    item only within a span where benchmark n-grams cover enough words for a leak of that item.

    A leak must reach `share` of an exact copy's score. The score of `enough_words` consecutive
    words always qualifies, and a score below that of `least_words` qualifies only for exact copies.
    """

    seed_words: int = 3
    common_word_items: int = 9
    common_word_share: float = 0.002
    rare_items: int = 8
    share: float = 0.5
    least_words: int = 8
    enough_words: int = 13

    def least_score(self, n_words: Column) -> Column:
        """Return the minimum alignment score that counts as a leak for an item of this length."""
        required_words = F.greatest(n_words * self.share, F.lit(self.least_words))
        return MATCH * F.least(required_words, F.lit(self.enough_words), n_words)


def _hash_ngrams(
    hashes: np.ndarray, counts: np.ndarray, n: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield per-position hashes and an in-bounds mask for contiguous n-grams, then skip-grams."""
    padded = np.pad(hashes, (0, n))
    n_remaining = np.repeat(counts, counts) - concat_ranges(0, counts)
    prefix_hashes = np.zeros_like(hashes)
    for offset in range(n - 1):
        prefix_hashes = (
            mix64(
                prefix_hashes * GOLDEN_RATIO_64 + padded[offset : offset + len(hashes)]
            )
            if offset
            else hashes
        )
    for last_offset in (n - 1, n):
        ngrams = mix64(
            prefix_hashes * GOLDEN_RATIO_64
            + padded[last_offset : last_offset + len(hashes)]
        )
        yield ngrams.view(np.int64), n_remaining > last_offset


def _deduplicate_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Deduplicate items by word sequence, dropping those shorter than a seed.

    Each row has the sequence hash (`item`), the minimum `item_id`, and the word and n-gram hashes.
    """

    def hash_words(texts: pa.Array) -> Columns:
        words = tokenize_lowercase(texts)
        hashes = words.hashes()
        list_columns = [(hashes.view(np.int64), words.counts)] + [
            (ngrams[in_bounds], group_sums(in_bounds.astype(int), words.counts))
            for ngrams, in_bounds in _hash_ngrams(hashes, words.counts, seed_words)
        ]
        return [
            pa.ListArray.from_arrays(counts_to_offsets(counts), values)
            for values, counts in list_columns
        ]

    schema = "words array<long>, grams array<long>, skips array<long>"
    hashed = map_texts(benchmark, hash_words, schema, ["item_id"])
    grouped = hashed.filter(F.size("grams") > 0).groupBy("words", "grams", "skips")
    items = grouped.agg(
        F.min("item_id").alias("item_id"), F.xxhash64("words").alias("item")
    )
    return materialize(items, "benchmark-items")


def _find_common_words(items: DataFrame, config: MatchingConfig) -> Column:
    """Map each common word's hash to its item count (at most `1 / common_word_share` entries)."""
    n_words = items.agg(F.sum(F.size("words"))).first()[0] or 0
    min_count = max(n_words * config.common_word_share, config.common_word_items)
    counts = (
        items.select(F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .count()
    )
    common_words = counts.filter(F.col("count") >= min_count).toArrow().columns
    return F.map_from_arrays(
        *(F.lit(column.to_pylist()).cast("array<long>") for column in common_words)
    )


def _extract_item_ngrams(items: DataFrame, config: MatchingConfig) -> DataFrame:
    """Explode items into one row per n-gram (`seed`).

    `n_items` counts the items containing the n-gram, and `is_plain` means all its words are common.
    """
    common_words = _find_common_words(items, config)
    n = config.seed_words

    def explode_ngrams(column: str, n_skipped: int) -> DataFrame:
        ngram_words = [
            F.get("words", F.col("start") + offset)
            for offset in (*range(n - 1), n - 1 + n_skipped)
        ]
        word_item_counts = [
            F.coalesce(F.try_element_at(common_words, word), F.lit(0))
            for word in ngram_words
        ]
        return items.select(
            "item", "words", F.posexplode(column).alias("start", "seed")
        ).select(
            "item",
            "start",
            "seed",
            F.lit(bool(n_skipped)).alias("skips"),
            F.array_min(F.array(*word_item_counts)).alias("word_items"),
            F.ceil(config.least_score(F.size("words")) / MATCH).alias("leak_words"),
        )

    ngrams = explode_ngrams("grams", 0).union(explode_ngrams("skips", 1))
    item_counts = ngrams.groupBy("seed").agg(F.count_distinct("item").alias("n_items"))
    all_words_common = F.col("word_items") >= config.common_word_items * F.col(
        "n_items"
    )
    with_counts = lookup_join(ngrams, item_counts, ["seed"], spread_by=["item"])
    return materialize(
        with_counts.withColumn("is_plain", all_words_common), "item-grams"
    )


def select_rare_seeds(ngrams: DataFrame, config: MatchingConfig) -> DataFrame:
    """Select the seeds of each `item`.

    Each `seed` comes with the number of seed matches a passage requires (`needs`) and the minimum
    number of words its quoted span must cover (`least_quoted`).
    """
    is_shared = F.col("n_items") > config.rare_items
    ngrams = ngrams.withColumn(
        "least_quoted", F.when(is_shared, F.col("leak_words")).otherwise(0)
    )
    columns = ["seed", "least_quoted", "item"]
    skipgram_seeds = ngrams.filter("skips AND NOT is_plain").select(
        *columns, F.lit(_MIN_SEED_MATCHES)
    )
    ngrams = ngrams.filter("NOT skips")

    item_window = Window.partitionBy("item")
    ordered_window = item_window.orderBy("start")
    span = max(config.least_words - config.seed_words, 0)
    lookahead = ordered_window.rowsBetween(0, span)
    lookbehind = ordered_window.rowsBetween(-span, 0)
    is_rare = ~F.col("is_plain")
    has_too_few_seeds = F.count_if(is_rare).over(lookahead) < _MIN_SEED_MATCHES
    ngrams = ngrams.withColumn(
        "opens_plain_run", has_too_few_seeds & (F.count("*").over(lookahead) > span)
    )
    ngrams = ngrams.withColumn(
        "is_seed", is_rare | F.max("opens_plain_run").over(lookbehind)
    )

    grouped = ngrams.groupBy(*columns, "n_items", "is_plain")
    ranked = grouped.agg(F.max("is_seed").alias("is_seed")).withColumns(
        {
            "rank": F.row_number().over(
                item_window.orderBy("n_items", "is_plain", "seed")
            ),
            "needs": F.least(F.count("*").over(item_window), F.lit(_MIN_SEED_MATCHES)),
        }
    )
    seeds = ranked.filter(F.col("is_seed") | (F.col("rank") <= _MIN_SEED_MATCHES))
    return seeds.select(*columns, "needs").union(skipgram_seeds).distinct()


def _find_candidates(
    keyed_docs: DataFrame, items: DataFrame, config: MatchingConfig
) -> DataFrame:
    """For each matching `doc`, collect the `items` with enough seed hits and the hit positions."""
    item_ngrams = _extract_item_ngrams(items, config)
    seeds = materialize(select_rare_seeds(item_ngrams, config), "seeds")
    ngram_filter, seed_filter = (
        build_bloom_filter(df, F.col("seed")) for df in (item_ngrams, seeds)
    )

    def find_seeds(texts: pa.Array) -> tuple[np.ndarray, Columns]:
        words = tokenize_lowercase(texts)
        n = config.seed_words
        matches = []
        for n_skipped, (ngrams, in_bounds) in enumerate(
            _hash_ngrams(words.hashes(), words.counts, n)
        ):
            starts = np.flatnonzero(might_contain(ngram_filter, ngrams) & in_bounds)
            matches.append(np.stack([starts, starts + n + n_skipped, ngrams[starts]]))
        matches = np.concatenate(matches, axis=1)
        offsets = counts_to_offsets(words.counts)
        starts, ends, ngrams = matches[:, np.argsort(matches[0], kind="stable")]
        doc_indices = np.searchsorted(offsets, starts, side="right") - 1
        is_span_start = (np.diff(starts, prepend=0) > _QUOTATION_GAP) | (
            np.diff(doc_indices, prepend=-1) > 0
        )
        span_ids = np.cumsum(is_span_start)
        max_ends = np.maximum.accumulate(ends)
        added_coverage = np.minimum(np.diff(max_ends, prepend=0), ends - starts)
        span_coverage = np.bincount(span_ids, added_coverage).astype(np.int64)[span_ids]
        is_seed = might_contain(seed_filter, ngrams)
        columns = (ngrams, starts - offsets[doc_indices], span_coverage)
        return doc_indices[is_seed], [column[is_seed] for column in columns]

    hits = expand_texts(
        keyed_docs, find_seeds, "seed long, start int, n_quoted long", ["doc"]
    )
    # Each seed has few distinct thresholds, so filter hits on them before joining to items.
    thresholds = materialize(
        seeds.select("seed", "least_quoted").distinct(), "seed-thresholds"
    )
    hits = lookup_join(hits, thresholds, ["seed"], spread_by=["doc"])
    hits = hits.filter("n_quoted >= least_quoted")
    pairs = (
        lookup_join(hits, seeds, thresholds.columns, spread_by=["doc"])
        .groupBy("doc", "item", "needs")
        .agg(F.sort_array(F.collect_set("start")).alias("starts"))
        .filter(F.size("starts") >= F.col("needs"))
    )
    pairs = lookup_join(
        pairs, items.drop("grams", "skips"), ["item"], spread_by=["doc"]
    )
    item_list = F.collect_list(F.struct("item_id", "words", "starts")).alias("items")
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("item"))
    chunks = pairs.withColumn("row", F.floor(row_number / _ITEMS_PER_ROW)).groupBy(
        "doc", "row"
    )
    return materialize(chunks.agg(item_list), "leak-candidates")


def _best_alignment(
    item: np.ndarray, text: np.ndarray, seed_starts: np.ndarray
) -> Alignment:
    """Return the item's best alignment to the passages around its seeds. Ties go to the first."""
    # Beyond this distance from a seed, gap penalties would cancel out any alignment's score.
    radius = (1 + MATCH) * len(item)
    best = Alignment(0, 0, 0)
    for starts in np.split(
        seed_starts, np.flatnonzero(np.diff(seed_starts) > 2 * radius) + 1
    ):
        offset = max(int(starts[0]) - radius, 0)
        score, start, end = align(item, text[offset : int(starts[-1]) + radius])
        if score > best.score:
            best = Alignment(score, offset + start, offset + end)
    return best


def _align_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for docs, candidates, texts in small_batches(batches):
        words = tokenize_lowercase(texts)
        hashes = np.split(words.hashes().view(np.int64), np.cumsum(words.counts)[:-1])
        doc_indices = np.repeat(
            np.arange(len(docs)), candidates.value_lengths().to_numpy()
        )
        item_ids, items, seed_starts = candidates.flatten().flatten()
        alignments = [
            _best_alignment(
                item.values.to_numpy(), hashes[doc_index], starts.values.to_numpy()
            )
            for doc_index, item, starts in zip(doc_indices, items, seed_starts)
        ]
        yield [
            docs.take(doc_indices),
            item_ids,
            items.value_lengths(),
            *zip(*alignments),
        ]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) that leaked into it.

    The columns are `doc_id`, `item_id`, the alignment `score`, its `similarity` (1 for an exact
    copy), the zero-based range [`start_word`, `end_word`) of the aligned passage, and the document
    key `doc`. Items with identical words are reported under their lowest ID. Null items, items
    shorter than a seed and null texts never match. Duplicate rows are reported once.
    """
    keyed_docs = docs.select(document_key().alias("doc"), "text")
    candidates = _find_candidates(
        keyed_docs, _deduplicate_items(benchmark, config.seed_words), config
    )
    candidate_docs = latest_per_key(
        keyed_docs.filter(bloom_predicate(candidates, ["doc"])), ["doc"], "doc"
    )
    aligned = map_batches(
        with_text_last(candidate_docs.join(candidates, "doc"), ["doc", "items"]),
        _align_candidates,
        "doc struct<doc_id: long, text_hash: long>, item_id long, n_words long, "
        "score long, start_word long, end_word long",
    )
    leaks = aligned.filter(F.col("score") >= config.least_score(F.col("n_words")))
    similarity = (F.col("score") / (MATCH * F.col("n_words"))).alias("similarity")
    return leaks.select(
        "doc.doc_id", "item_id", "score", similarity, "start_word", "end_word", "doc"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return a `contaminated` flag, the leaked item count and the worst leak for each input row.

    The worst leak has the highest similarity, with ties going to the lowest `item_id`. Its columns
    come from `find_leaks` and are null for clean documents. An empty benchmark flags no documents.
    """
    leak = F.struct("item_id", "score", "similarity", "start_word", "end_word")
    worst_leak = F.min_by(leak, F.struct(-F.col("similarity"), leak)).alias("worst")
    leaks = find_leaks(docs, benchmark, config)
    leak_summary = leaks.groupBy("doc").agg(F.count("*").alias("n_items"), worst_leak)
    joined = docs.select(document_key().alias("doc")).join(leak_summary, "doc", "left")
    n_items = F.coalesce("n_items", F.lit(0))
    return joined.select(
        "doc.doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "worst.*",
    )
