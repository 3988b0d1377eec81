"""Distributed training and scoring of a word bigram model with modified Kneser-Ney smoothing.

The *key* of a word or bigram is its 64-bit hash. The model is a table of *shards*, each a sorted
array of keys with their costs. The shard count scales with the corpus and the shards stay on the
cluster, so vocabulary size is unbounded.

Each key has two costs. For a word, they are the negative logs of its lower-order probability and
its back-off weight. A bigram uses only the second: its cost relative to backing off. The cost of a
text is therefore a sum over its keys, each of which can be looked up independently.

Only bounded-size data is sent to every task: the most common keys and a Bloom filter of the
bigrams. Common keys are scored map-side, which prevents hot keys from skewing the shards. All other
keys are routed to their shard as compressed sorted arrays, and texts are never shuffled.
"""

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.llm.batches import (
    Columns,
    map_batches,
    iter_rows,
    small_batches,
    with_text_last,
)
from fleetwarden.llm.routing import (
    FAN_OUT,
    group_indices_by_shard,
    pack,
    route_to_shards,
    unpack,
)
from fleetwarden.llm.words import GOLDEN_RATIO_64, mix64, counts_to_offsets, split_words
from fleetwarden.llm.working_tables import WorkingTable
from fleetwarden.operators.bloom import build_bloom_filter, might_contain
from fleetwarden.sources.scratch import materialize

# Target bytes of input text per shard. Shards may be as small as 1/32 of this so that every shuffle
# partition gets one.
SHARD_BYTES = 32 << 20
COMMON_KEYS = 1 << 19

# Key of the start-of-text token.
_START_KEY = 0
# Costs are fixed-point integers in units of 1 / _COST_SCALE nats, so sums are order-independent.
_COST_SCALE = 1024
_BATCH_BYTES = 8 << 20
_NULL_ID_SENTINEL = -(1 << 63)
# Per-word statistics columns. Five count bigrams starting with the word, the sixth ending with it.
_TOTAL = 0
_PRUNED = 1
_KEPT_BY_COUNT = slice(2, 5)
_PREDECESSORS = 5
_TALLY_WIDTH = 6
# Bit flags for a key's roles in a text, which determine which of its two costs apply.
_PREDICTED, _CONTEXT = 1, 2
# Role codes that tag a text's word count and common-key costs during routing.
_OWN_SUMS = 4, 5, 6


def _pack_deltas(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=0))


def _unpack_deltas(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed))


def _pack_zigzag(values: np.ndarray) -> bytes:
    return pack(values << 1 ^ values >> 63)


def _unpack_zigzag(packed: bytes) -> np.ndarray:
    values = unpack(packed)
    return (values.view(np.uint64) >> 1).view(np.int64) ^ -(values & 1)


def _pack_table(keys: np.ndarray, values: np.ndarray) -> tuple[bytes, bytes]:
    return _pack_deltas(keys), _pack_zigzag(values.T.ravel())


def _unpack_table(
    keys: bytes, values: bytes, width: int
) -> tuple[np.ndarray, np.ndarray]:
    return _unpack_deltas(keys), _unpack_zigzag(values).reshape(width, -1).T


def _word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of every word and the word count of each text."""
    words = split_words(texts)
    return words.hashes().view(np.int64), words.counts


def _previous_words(words: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    prev_words = np.roll(words, 1)
    prev_words[counts_to_offsets(n_words)[:-1][n_words > 0]] = _START_KEY
    return prev_words


def _bigram_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(first.view(np.uint64) * GOLDEN_RATIO_64 + second.view(np.uint64)).view(
        np.int64
    )


@dataclass(frozen=True)
class KeySpace:
    """Assigns words and bigrams to shards.

    The `frequent` words, beginning with the start-of-text token, are encoded as indices into that
    array and are never used as a bigram's shard key. The choice of words does not affect counts.
    """

    frequent: np.ndarray
    n_shards: int
    fan_out: int

    def numbers(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a vocabulary (frequent words, then the rest sorted) and each word's index."""
        indices = pd.Index(self.frequent).get_indexer(words)
        rare_words, inverse = np.unique(words[indices < 0], return_inverse=True)
        indices[indices < 0] = len(self.frequent) + inverse
        return np.concatenate([self.frequent, rare_words]), indices

    def bigram_shards(
        self, vocab: np.ndarray, first: np.ndarray, second: np.ndarray
    ) -> np.ndarray:
        """Shard each pair of `vocab` indices by an infrequent word, or else by its bigram key."""
        keys = _bigram_keys(vocab[first], vocab[second])
        for indices in second, first:
            np.copyto(keys, vocab[indices], where=indices >= len(self.frequent))
        return keys % self.n_shards


def estimate_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2, and 3 or more (Chen and Goodman, 1998).

    `count_of_counts[c]` is the number of n-grams with count c. Falls back to half of each count if
    the data is too sparse to give valid discounts.
    """
    counts = np.arange(1, 4)
    n = count_of_counts[1:5].astype(float)
    if n.all():
        discounts = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:3]
        if (discounts > 0).all():
            return np.array([0, *discounts])
    return np.arange(4) / 2


def _quantize_neg_log_probs(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(-_COST_SCALE * np.log(probabilities)).astype(np.int64)


def _summarize_counts(counts: np.ndarray) -> list[int]:
    """Return the total followed by the count-of-counts for 1, 2, 3, 4, and 5 or more."""
    return [
        int(counts.sum()),
        *np.bincount(counts.clip(max=5), minlength=6)[1:].tolist(),
    ]


def _aggregate_summaries(rows: DataFrame) -> np.ndarray:
    sums = rows.agg(*(F.sum(F.col("summary")[i]) for i in range(6))).first()
    return np.array([value or 0 for value in sums])


@dataclass(frozen=True)
class Smoothing:
    """Global smoothing parameters for computing costs from bigram counts and word statistics."""

    discounts: np.ndarray
    lower_discounts: np.ndarray
    floor: float
    n_bigrams: int

    @classmethod
    def of(cls, bigram_summary: np.ndarray, context_summary: np.ndarray) -> "Smoothing":
        """Estimate the discounts from the count summaries of both orders."""
        # The lower order uses continuation counts (distinct contexts per word). It backs off to a
        # uniform distribution over the vocabulary plus one unknown-word token.
        lower_discounts = estimate_discounts(context_summary)
        floor = (lower_discounts[[1, 2, 3, 3, 3]] @ context_summary[1:] or 1) / (
            context_summary[1:].sum() + 1
        )
        return cls(
            estimate_discounts(bigram_summary),
            lower_discounts,
            floor,
            max(context_summary[0], 1),
        )

    def _weights(self, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        totals = stats[:, _TOTAL]
        n_contexts = stats[:, _PREDECESSORS]
        mass = n_contexts - self.lower_discounts[n_contexts.clip(max=3)] + self.floor
        backoff_mass = stats[:, _PRUNED] + (
            stats[:, _KEPT_BY_COUNT] * self.discounts[1:]
        ).sum(axis=1)
        return mass / self.n_bigrams, np.where(
            totals > 0, backoff_mass / np.maximum(totals, 1), 1
        )

    def word_costs(self, stats: np.ndarray) -> np.ndarray:
        """Compute both costs for each word. Unknown words have all-zero statistics."""
        return _quantize_neg_log_probs(np.stack(self._weights(stats), axis=1))

    def bigram_costs(
        self, counts: np.ndarray, first_stats: np.ndarray, second_stats: np.ndarray
    ) -> np.ndarray:
        """Compute both costs for each bigram from its count and its words' statistics."""
        backoffs = self._weights(first_stats)[1]
        unigrams = self._weights(second_stats)[0]
        discounted_probs = (counts - self.discounts[counts.clip(max=3)]) / first_stats[
            :, _TOTAL
        ]
        cost_deltas = (
            _quantize_neg_log_probs(discounted_probs + backoffs * unigrams)
            - _quantize_neg_log_probs(backoffs)
            - _quantize_neg_log_probs(unigrams)
        )
        return np.stack([0 * cost_deltas, cost_deltas], axis=1)


@dataclass(frozen=True)
class BigramModel:
    """Distributed `shards` (`shard`, packed `keys` and `key_costs`) plus bounded lookup data."""

    shards: DataFrame
    space: KeySpace
    unknown_costs: np.ndarray
    common_keys: np.ndarray
    common_costs: np.ndarray
    bigram_filter: np.ndarray


def _add_up(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum partial counts by key. Fastest when each input is already sorted."""
    keys, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[0]))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)


def _map_shards(
    rows: DataFrame,
    space: KeySpace,
    shard_fn: Callable[[int, Iterator[tuple]], Iterable[tuple]],
    schema: str,
    *sort_cols: Column,
) -> DataFrame:
    """Apply `shard_fn` to each shard's id and rows. `shard` must be the first column."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, shard_rows in groupby(iter_rows(batches), itemgetter(0)):
            for output_rows in batched(shard_fn(shard, shard_rows), 256):
                yield list(zip(*output_rows))

    partitioned_df = rows.repartitionById(space.n_shards, "shard")
    return map_batches(
        partitioned_df.sortWithinPartitions("shard", *sort_cols),
        process_partition,
        schema,
    )


def _route_word_counts(rows: DataFrame, width: int, space: KeySpace) -> DataFrame:
    """Route each word in the packed tables to a `shard`, with a `tally` of `width` columns.

    Input tables have an extra leading column: the target shard's offset from the word's own shard.
    """

    def unpack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for words, values in (
            _unpack_table(*row, 1 + width) for row in iter_rows(batches)
        ):
            shards = (words % space.n_shards + values[:, 0]) % space.n_shards
            yield np.vstack([shards, words, values[:, 1:].T])

    def pack_by_shard(entries: np.ndarray) -> Iterator[tuple]:
        entries = entries[:, np.argsort(entries[1], kind="stable")]
        for shard, indices in group_indices_by_shard(entries[0]):
            yield shard, *_pack_table(entries[1, indices], entries[2:, indices].T)

    schema = "shard int, words binary, tally binary"
    return route_to_shards(
        rows, unpack_entries, pack_by_shard, schema, space.n_shards, space.fan_out
    )


def _find_frequent_words(sample_df: DataFrame, max_words: int) -> np.ndarray:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for (texts,) in small_batches(batches):
            yield np.unique(_word_keys(texts)[0], return_counts=True)

    counts_df = map_batches(
        with_text_last(sample_df, []), count_words, "word long, n long"
    )
    totals_df = counts_df.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    words = (
        totals_df.orderBy(F.desc("n"), "word")
        .limit(max_words)
        .toArrow()["word"]
        .to_numpy()
    )
    return np.append(_START_KEY, words[words != _START_KEY])


def _count_bigrams(docs_df: DataFrame, space: KeySpace, min_count: int) -> WorkingTable:
    """Compute the retained `bigrams`, count `summary` and word statistics (`tally`) per `shard`.

    `tally` has an extra column: shard + 1 if the shard retained a bigram with the word, else 0.
    """
    n_frequent = len(space.frequent)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for (texts,) in small_batches(batches, _BATCH_BYTES):
            yield count_batch(*_word_keys(texts))

    def count_batch(words: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        words, word_ids = space.numbers(words)
        pairs, counts = np.unique(
            _previous_words(word_ids, n_words) << 32 | word_ids, return_counts=True
        )
        pairs = np.stack(np.divmod(pairs, 1 << 32))
        return np.vstack([space.bigram_shards(words, *pairs), words[pairs], counts])

    def pack_by_shard(entries: np.ndarray) -> Iterator[tuple]:
        words, word_ids = space.numbers(entries[1:3].ravel())
        pairs = word_ids.reshape(2, -1)
        counts = entries[3]
        for shard, indices in group_indices_by_shard(entries[0]):
            indices = indices[np.argsort(pairs[0, indices], kind="stable")]
            shard_pairs = pairs[:, indices]
            rare_ids, inverse = np.unique(
                shard_pairs[shard_pairs >= n_frequent], return_inverse=True
            )
            shard_pairs[shard_pairs >= n_frequent] = n_frequent + inverse
            bigrams = (
                _pack_deltas(shard_pairs[0]),
                pack(shard_pairs[1]),
                pack(counts[indices]),
            )
            yield shard, _pack_deltas(words[rare_ids]), *bigrams

    def merge_counts(rows: list[tuple]) -> tuple[np.ndarray, ...]:
        vocabs = [_unpack_deltas(row[1]) for row in rows]
        words, word_ids = space.numbers(np.concatenate(vocabs))
        partials = []
        end_offsets = np.cumsum(list(map(len, vocabs)))
        for (_, _, first, second, counts), id_map in zip(
            rows, np.split(word_ids, end_offsets)
        ):
            pairs = np.stack([_unpack_deltas(first), unpack(second)])
            pairs[pairs >= n_frequent] = id_map[pairs[pairs >= n_frequent] - n_frequent]
            partials.append((pairs[0] << 32 | pairs[1], unpack(counts)))
        pairs, counts = _add_up(partials)
        return words, *np.divmod(pairs, 1 << 32), counts

    def aggregate_shard(shard: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        words, first, second, counts = merge_counts(list(rows))
        keep_mask = counts >= min_count
        bigrams = np.concatenate([words[first[keep_mask]], words[second[keep_mask]]])
        stats = np.zeros((len(words), _TALLY_WIDTH + 1), np.int64)
        count_masks = (keep_mask & (counts.clip(max=3) == count) for count in (1, 2, 3))
        for column, weights in enumerate([counts, counts * ~keep_mask, *count_masks]):
            stats[:, column] = np.bincount(first, weights, len(words))
        stats[:, _PREDECESSORS] = np.bincount(second, minlength=len(words))
        stats[first[keep_mask], -1] = stats[second[keep_mask], -1] = 1 + shard
        seen_ids = np.flatnonzero(stats.any(axis=1))
        seen_ids = seen_ids[np.argsort(words[seen_ids])]
        packed_stats = _pack_table(
            words[seen_ids], np.pad(stats[seen_ids], [(0, 0), (1, 0)])
        )
        yield shard, *packed_stats, pack(bigrams), pack(
            counts[keep_mask]
        ), _summarize_counts(counts)

    shuffle_schema = (
        "shard int, words binary, first binary, second binary, counts binary"
    )
    counts_df = route_to_shards(
        with_text_last(docs_df, []),
        count_partition,
        pack_by_shard,
        shuffle_schema,
        space.n_shards,
        space.fan_out,
    )
    schema = "shard int, words binary, tally binary, bigrams binary, counts binary, summary array<long>"
    return WorkingTable(
        _map_shards(counts_df, space, aggregate_shard, schema), "bigrams"
    )


def _aggregate_word_counts(counts_df: DataFrame, space: KeySpace) -> WorkingTable:
    """Sum the `tally` of each shard's `words`, with copies for those other shards need (`wanted`)."""

    def aggregate_shard(shard: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        rows = list(rows)
        words = np.sort(
            pd.unique(np.concatenate([_unpack_deltas(row[1]) for row in rows]))
        )
        total = np.zeros((_TALLY_WIDTH, len(words)), np.int64)
        requests = []
        for _, *packed in rows:
            row_words, stats = _unpack_table(*packed, _TALLY_WIDTH + 1)
            indices = np.searchsorted(words, row_words)
            source = stats[:, -1] - 1
            for sums, counts in zip(total, stats.T):
                np.add.at(sums, indices, counts)
            requests.append(
                np.stack([indices, source - shard])[
                    :, (source >= 0) & (source != shard)
                ]
            )
        indices, shard_offsets = (requests := np.hstack(requests))[
            :, np.argsort(requests[0], kind="stable")
        ]
        responses = _pack_table(
            words[indices], np.vstack([shard_offsets, total[:, indices]]).T
        )
        yield shard, *_pack_table(words, total.T), *responses, _summarize_counts(
            total[_PREDECESSORS]
        )

    partials_df = _route_word_counts(
        counts_df.select("words", "tally"), _TALLY_WIDTH + 1, space
    )
    schema = "shard int, words binary, tally binary, wanted binary, replies binary, summary array<long>"
    return WorkingTable(
        _map_shards(partials_df, space, aggregate_shard, schema), "word-tallies"
    )


def _build_model_shards(
    counts_df: DataFrame,
    word_stats_df: DataFrame,
    space: KeySpace,
    smoothing: Smoothing,
    n_common: int,
) -> DataFrame:
    """Build the model shards, each with its `bigram_keys` and its share of the most common keys."""

    def compute_shard_costs(shard: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        partials = []
        pairs = np.zeros((2, 0), np.int64)
        counts = np.zeros(0, np.int64)
        for _, words, stats, bigrams, packed_counts in rows:
            if bigrams:
                pairs = unpack(bigrams).reshape(2, -1)
                counts = unpack(packed_counts)
            else:
                partials.append(_unpack_table(words, stats, _TALLY_WIDTH))
        if not partials:
            return
        words, stats = _add_up(partials)
        is_local = words % space.n_shards == shard
        bigram_keys = _bigram_keys(*pairs)
        bigram_costs = smoothing.bigram_costs(
            counts, *stats[np.searchsorted(words, pairs)]
        )
        keys = np.concatenate([words[is_local], bigram_keys])
        costs = np.concatenate([smoothing.word_costs(stats[is_local]), bigram_costs])
        by_count = np.argsort(
            -np.concatenate([stats[is_local, _TOTAL], counts]), kind="stable"
        )
        order = np.argsort(keys)
        top = by_count[: (n_common + shard) // space.n_shards]
        tables = *_pack_table(keys[order], costs[order]), *_pack_table(
            keys[top], costs[top]
        )
        yield shard, *tables, pack(bigram_keys)

    remote_stats_df = _route_word_counts(
        word_stats_df.select("wanted", "replies"), _TALLY_WIDTH, space
    )
    local_stats_df = word_stats_df.select(*remote_stats_df.columns)
    bigrams_df = counts_df.select("shard", "bigrams", "counts")
    combined_df = local_stats_df.union(remote_stats_df).unionByName(
        bigrams_df, allowMissingColumns=True
    )
    schema = (
        "shard int, keys binary, key_costs binary, "
        "common_keys binary, common_costs binary, bigram_keys binary"
    )
    return materialize(
        _map_shards(combined_df, space, compute_shard_costs, schema), "bigram-model"
    )


def _build_bigram_bloom_filter(shards_df: DataFrame) -> np.ndarray:
    def unpack_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return ([unpack(keys)] for (keys,) in iter_rows(batches))

    return build_bloom_filter(
        map_batches(shards_df.select("bigram_keys"), unpack_keys, "key long"),
        F.col("key"),
    )


def fit_bigram_model(
    docs_df: DataFrame,
    min_count: int = 5,
    *,
    shard_bytes: int = SHARD_BYTES,
    n_common: int = COMMON_KEYS,
    fan_out: int = FAN_OUT,
) -> BigramModel:
    """Fit a bigram model on all texts, tokenized on ASCII whitespace.

    Bigrams seen fewer than `min_count` times contribute to all totals and discounts, but their
    probability mass goes to the back-off weight. Without this pruning the model would memorize its
    training data, and texts with a duplicate or two would get artificially low perplexity.
    `shard_bytes`, `n_common` and `fan_out` do not affect the probabilities.
    """
    n_bytes = docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_full_shards = n_bytes / shard_bytes
    n_partitions = int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_df = docs_df.select("text").sample(min(1 / n_full_shards, 1.0), seed=0)
    n_shards = math.ceil(max(n_full_shards, min(32 * n_full_shards, n_partitions)))
    space = KeySpace(_find_frequent_words(sample_df, n_common // 16), n_shards, fan_out)
    bigram_counts = _count_bigrams(docs_df, space, min_count)
    word_stats = _aggregate_word_counts(bigram_counts.rows, space)
    smoothing = Smoothing.of(
        _aggregate_summaries(bigram_counts.rows), _aggregate_summaries(word_stats.rows)
    )
    shards_df = _build_model_shards(
        bigram_counts.rows, word_stats.rows, space, smoothing, n_common
    )
    bigram_counts.discard()
    word_stats.discard()
    unknown_costs = smoothing.word_costs(np.zeros((1, _TALLY_WIDTH), np.int64))
    common_rows = shards_df.select("common_keys", "common_costs").collect()
    common_tables = [
        (np.zeros(0, np.int64), unknown_costs[:0]),
        *(_unpack_table(*row, 2) for row in common_rows),
    ]
    keys, costs = map(np.concatenate, zip(*common_tables))
    model_df = shards_df.select("shard", "keys", "key_costs")
    return BigramModel(
        model_df,
        space,
        unknown_costs,
        keys,
        costs.astype(np.int32),
        _build_bigram_bloom_filter(shards_df),
    )


def _sum_costs(postings: np.ndarray, costs: np.ndarray, n_texts: int) -> np.ndarray:
    """Sum costs per text for each role. A posting is encoded as 4 * text index + role flags."""
    role_costs = (
        costs[:, 0] * (postings & _PREDICTED > 0),
        costs[:, 1] * (postings & _CONTEXT > 0),
    )
    return np.concatenate(
        [np.bincount(postings >> 2, weights, n_texts) for weights in role_costs]
    ).astype(np.int64)


def _factorize_doc_variants(
    doc_ids: np.ndarray, variants: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each (id, variant) pair, and the distinct pairs as two rows."""
    (id_codes, unique_ids), (variant_codes, unique_variants) = map(
        pd.factorize, (doc_ids, variants)
    )
    codes, pairs = pd.factorize(id_codes << 32 | variant_codes)
    return codes, np.stack(
        [unique_ids[pairs >> 32], unique_variants[pairs & 0xFFFFFFFF]]
    )


def _build_lookup_requests(docs_df: DataFrame, model: BigramModel) -> DataFrame:
    """Build a request per `batch` and `shard` with the lookup keys (`asked`) and their `postings`.

    An extra row per batch has no keys and carries the texts' `n_words` and common-key `costs`.
    """
    space = model.space
    bigram_filter = model.bigram_filter
    common_keys = model.common_keys
    common_costs = model.common_costs

    def iter_postings(
        keys: np.ndarray, n_words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (keys, postings, shards) for start tokens, then words, then bigrams."""
        non_empty = np.flatnonzero(n_words)
        start_keys = np.full(len(non_empty), _START_KEY)
        yield start_keys, non_empty << 2 | _CONTEXT, start_keys % space.n_shards
        postings = np.repeat(
            np.arange(len(n_words)) << 2 | _PREDICTED | _CONTEXT, n_words
        )
        postings[np.cumsum(n_words)[non_empty] - 1] -= _CONTEXT
        yield keys, postings, keys % space.n_shards
        prev_keys = _previous_words(keys, n_words)
        bigrams = _bigram_keys(prev_keys, keys)
        in_filter = might_contain(bigram_filter, bigrams)
        words, word_ids = space.numbers(
            np.concatenate([prev_keys[in_filter], keys[in_filter]])
        )
        shards = space.bigram_shards(words, *word_ids.reshape(2, -1))
        yield bigrams[in_filter], postings[in_filter] & ~_PREDICTED | _CONTEXT, shards

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        common_index = pd.Index(common_keys)
        for doc_ids, variants, texts in small_batches(batches, _BATCH_BYTES):
            doc_keys, n_texts = np.stack(
                [doc_ids.to_numpy(), variants.to_numpy()]
            ), len(texts)
            (words, n_words), costs, lookups = _word_keys(texts), 0, []
            for keys, postings, shards in iter_postings(words, n_words):
                indices = common_index.get_indexer(keys)
                is_common = indices >= 0
                costs += _sum_costs(
                    postings[is_common], common_costs[indices[is_common]], n_texts
                )
                text_indices, roles = np.divmod(postings[~is_common], 4)
                lookups.append(
                    np.vstack(
                        [
                            shards[~is_common],
                            keys[~is_common],
                            roles,
                            doc_keys[:, text_indices],
                        ]
                    )
                )
            local_sums = [
                np.vstack(
                    [
                        doc_keys[0] % space.n_shards,
                        sums,
                        np.full(n_texts, role),
                        doc_keys,
                    ]
                )
                for role, sums in zip(_OWN_SUMS, [n_words, *costs.reshape(2, -1)])
            ]
            yield np.hstack(local_sums + lookups)

    def pack_by_shard(entries: np.ndarray) -> Iterator[tuple]:
        shards, keys, roles, *doc_keys = entries
        doc_codes, unique_docs = _factorize_doc_variants(*doc_keys)
        batch_id = zlib.crc32(unique_docs[0].tobytes())
        is_local_sum = roles >= _OWN_SUMS[0]
        sums = np.zeros((len(_OWN_SUMS), unique_docs.shape[1]), np.int64)
        np.add.at(
            sums,
            (roles[is_local_sum] - _OWN_SUMS[0], doc_codes[is_local_sum]),
            keys[is_local_sum],
        )
        text_indices = np.unique(doc_codes[is_local_sum])
        local_sums = (
            None,
            None,
            pack(sums[0, text_indices]),
            _pack_zigzag(sums[1:, text_indices].ravel()),
        )
        yield batch_id % space.n_shards, batch_id, *_pack_table(
            *unique_docs[:, text_indices]
        ), *local_sums
        lookup_indices = np.flatnonzero(~is_local_sum)
        for shard, indices in group_indices_by_shard(shards[lookup_indices]):
            indices = lookup_indices[indices][np.argsort(keys[lookup_indices[indices]])]
            # Send each shard only the ids of texts that have lookups on it.
            text_indices, inverse = np.unique(doc_codes[indices], return_inverse=True)
            request = _pack_table(keys[indices], inverse << 2 | roles[indices])
            yield shard, batch_id, *_pack_table(
                *unique_docs[:, text_indices]
            ), *request, None, None

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias(
        "id"
    )
    keyed_df = docs_df.select(doc_id, F.col("variant").cast("long"), "text")
    schema = (
        "shard int, batch long, doc_ids binary, variants binary, "
        "asked binary, postings binary, n_words binary, costs binary"
    )
    texts_df = with_text_last(keyed_df, ["id", "variant"])
    return route_to_shards(
        texts_df, build_entries, pack_by_shard, schema, space.n_shards, space.fan_out
    )


def _lookup_costs(requests_df: DataFrame, model: BigramModel) -> DataFrame:
    """Replace each request's keys and postings with the summed `costs` per text."""
    unknown_costs = model.unknown_costs

    def resolve_requests(shard: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        # A trailing max-value sentinel keeps lookups in bounds, even for an empty shard.
        shard_keys = np.array([np.iinfo(np.int64).max])
        shard_costs = unknown_costs
        for (
            _,
            batch_id,
            doc_ids,
            variants,
            lookup_keys,
            postings,
            n_words,
            costs,
            keys,
            key_costs,
        ) in rows:
            if keys:
                keys, key_costs = _unpack_table(keys, key_costs, 2)
                shard_keys = np.append(keys, shard_keys)
                shard_costs = np.vstack([key_costs, shard_costs])
                continue
            if lookup_keys:
                lookup_keys = _unpack_deltas(lookup_keys)
                indices = np.searchsorted(shard_keys, lookup_keys)
                resolved_costs = shard_costs[
                    np.where(shard_keys[indices] == lookup_keys, indices, -1)
                ]
                sums = _sum_costs(
                    _unpack_zigzag(postings), resolved_costs, len(unpack(doc_ids))
                )
                costs = _pack_zigzag(sums)
            yield batch_id, doc_ids, variants, n_words, costs

    combined_df = requests_df.unionByName(model.shards, allowMissingColumns=True)
    schema = "batch long, doc_ids binary, variants binary, n_words binary, costs binary"
    return _map_shards(
        combined_df, model.space, resolve_requests, schema, F.col("keys").isNull()
    )


def _sum_lookup_results(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for _, rows in groupby(iter_rows(batches), itemgetter(0)):
        partials = []
        for _, doc_ids, variants, n_words, costs in rows:
            unigram_costs, context_costs = _unpack_zigzag(costs).reshape(2, -1)
            sums = (
                unpack(n_words) if n_words else 0 * unigram_costs,
                unigram_costs + context_costs,
                unigram_costs,
            )
            partials.append(
                np.stack(
                    [_unpack_deltas(doc_ids), _unpack_zigzag(variants), *sums], axis=1
                )
            )
        totals = (
            pd.DataFrame(np.concatenate(partials)).groupby([0, 1], as_index=False).sum()
        )
        yield list(totals.to_numpy().T)


def compute_text_costs(docs_df: DataFrame, model: BigramModel) -> DataFrame:
    """Return partial sums of `n_words`, `cost` and `backoff_cost` per `doc_id` and `variant`.

    `variant` is an integer that distinguishes texts with the same id. `backoff_cost` uses only the
    lower-order model, which counts distinct contexts and so is unaffected by duplicate texts.
    """
    results_df = _lookup_costs(_build_lookup_requests(docs_df, model), model)
    # Results carry their document ids, so a retried task can safely use different batch boundaries.
    by_batch_df = results_df.repartition("batch").sortWithinPartitions("batch")
    schema = "doc_id long, variant long, n_words long, cost long, backoff_cost long"
    sums_df = map_batches(by_batch_df, _sum_lookup_results, schema)
    return sums_df.withColumn("doc_id", F.nullif("doc_id", F.lit(_NULL_ID_SENTINEL)))


def aggregate_perplexity(cost_col: str) -> Column:
    """Aggregate `compute_text_costs` rows into per-word perplexity; null if there are no words."""
    return F.exp(F.try_divide(F.sum(cost_col), F.sum("n_words")) / _COST_SCALE)


def compute_perplexities(docs_df: DataFrame, model: BigramModel) -> DataFrame:
    """Compute the per-word `perplexity` of each `doc_id`; null if its text is null or has no words.

    Rows with the same id, including null, are combined into one row with their overall perplexity.
    """
    costs_df = compute_text_costs(docs_df.withColumn("variant", F.lit(0)), model)
    return costs_df.groupBy("doc_id").agg(
        aggregate_perplexity("cost").alias("perplexity")
    )
