"""Multi-pattern substring search, implemented as a join on q-grams.

Each pattern is anchored at one literal q-gram of up to 16 characters that few other patterns share.
Tasks compute a rolling hash over their texts and probe a Bloom filter of the anchors. With many
patterns, most short q-grams of a text match some anchor, so the literal context that the patterns
have around a q-gram must pass the filter too. Tasks emit only a short snippet per hit, which is
joined with that anchor's patterns and verified. The patterns therefore stay in a DataFrame, and
shuffle size scales with the number of matches rather than with patterns times texts.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fleetwarden.operators.bloom import build_bloom_filter, might_contain
from fleetwarden.operators.keyed import fits_broadcast, lookup_join
from fleetwarden.sources.scratch import materialize
from fleetwarden.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Anchor widths, mapped to the approximate frequency of such q-grams in text relative to the widest.
_FREQUENCY_WEIGHTS = {16: 1, 8: 2, 4: 16, 2: 1024, 1: 16_384, 0: 1 << 20}
_CHOICES_PER_PATTERN = 8
_BLOCK_CHARS = 1 << 15
_ROWS_PER_BATCH = 4096
_MAX_ANCHORS_PER_TASK = 1 << 15
# Hash multipliers: arbitrary odd numbers with well-mixed bits.
_LOW = np.uint64(0x9E3779B97F4A7C15)
_HIGH = np.uint64(0xBF58476D1CE4E5B9)

# A pattern's shape describes the context to compare around its q-gram, which starts at `offset`.
# `before` and `after` bound the pattern's extent, and `mask` has a bit for each literal among the
# `_SIDE` characters on either side. Tasks hold at most about `_MAX_SHAPES` shapes (12 MiB).
# Remaining patterns are looked up by q-gram alone, with `reach` as the bound on both sides.
_SIDE, _MAX_SHAPES = 32, 1 << 19
_WINDOW_SIZE = 2 * _SIDE + 16
_ANCHOR_FIELDS = {
    "gram": pa.string(),
    "offset": pa.int32(),
    "pattern": pa.string(),
    "reach": pa.int64(),
}
_SHAPE_FIELDS = {"before": pa.int32(), "after": pa.int32(), "mask": pa.int64()}
_CANDIDATE_SCHEMA = pa.schema(_ANCHOR_FIELDS | _SHAPE_FIELDS)
_HASH_SCHEMA = pa.schema(
    dict.fromkeys(("commonness", "gram_hash", "bare_hash", "shaped_hash"), pa.int64())
)
_HIT_SCHEMA = pa.schema(
    {"anchor_hash": pa.int64(), "at": pa.int32(), "snippet": pa.string()}
)
# Lookup table that expands eight mask bits to a 64-bit mask selecting the corresponding bytes.
_BYTE_MASKS = (
    np.unpackbits(np.arange(256, dtype=np.uint8), bitorder="little") * 255
).view("<u8")


def _pack_byte_windows(text: str) -> np.ndarray:
    """Pack the low bytes of each sliding window of eight characters into a uint64."""
    low_bytes = np.frombuffer((text + "\0" * 16).encode("utf-32-le"), "<u4").astype(
        np.uint8
    )
    return np.ndarray(len(text) + 8, "<u8", low_bytes, strides=(1,)).copy()


def _gram_hashes(windows: np.ndarray, width: int) -> np.ndarray:
    """Hash the q-gram of `width` characters starting at each position."""
    grams = windows[:-8] & np.uint64((1 << 8 * min(width, 8)) - 1)
    if width > 8:
        grams += windows[8:] * _HIGH
    grams ^= grams >> 29
    grams *= _LOW
    return grams ^ (grams >> 32)


def _context_hashes(
    windows: np.ndarray,
    positions: np.ndarray,
    widths: np.ndarray | int,
    masks: np.ndarray,
) -> np.ndarray:
    """Hash the characters selected by each mask around the q-gram at its position."""
    hashes = np.zeros(len(positions), np.uint64)
    for bit in range(0, 2 * _SIDE, 8):
        starts = positions + (bit - _SIDE + widths * (bit >= _SIDE))
        hashes += windows[starts] & _BYTE_MASKS[(masks >> bit) & 255]
        hashes ^= hashes >> 29
        hashes *= _LOW
    return hashes


def _anchor_hashes(
    hashes: np.ndarray, before: np.ndarray | int, after: np.ndarray | int
) -> np.ndarray:
    mixed = (hashes + (np.uint64(before) << np.uint64(32)) + np.uint64(after)) * _HIGH
    return (mixed ^ (mixed >> 32)).view(np.int64)


def _candidate_anchors(pattern: str, wildcard: str | None) -> Iterator[tuple]:
    """Yield a few candidate anchors for a pattern, or the empty q-gram if it has no literals."""
    spans, start, literal_mask = [], 0, 0
    for run in pattern.split(wildcard) if wildcard else [pattern]:
        if width := next(width for width in _FREQUENCY_WEIGHTS if width <= len(run)):
            last = start + len(run) - width
            spans += [
                (offset, width)
                for offset in (*range(start, last, -(-width // 2)), last)
            ]
            literal_mask |= ((1 << len(run)) - 1) << (start + _SIDE)
        start += len(run) + 1
    for offset, width in (
        spans[:: -len(spans) // _CHOICES_PER_PATTERN] if spans else [(0, 0)]
    ):
        extents = offset, len(pattern) - offset - width
        reach = 1 << (max(extents) | 15).bit_length()
        before, after = (n if n <= _SIDE else 1 << n.bit_length() for n in extents)
        left, right = (
            (literal_mask >> n) % (1 << _SIDE) for n in (offset, offset + width + _SIDE)
        )
        # Exclude the farthest character, which would occupy the sign bit.
        mask = (left | right << _SIDE) % (1 << 63)
        yield pattern[
            offset : offset + width
        ], offset, pattern, reach, before, after, mask


def _hash_candidates(choices: Iterable[tuple]) -> pa.RecordBatch:
    grams, offsets, patterns, *numeric_columns = columns = list(zip(*choices))
    reaches, before, after, masks = map(np.array, numeric_columns)
    contexts = (
        pattern[max(pos - _SIDE, 0) : pos].rjust(_SIDE)
        + pattern[pos : pos + 16 + _SIDE]
        for pattern, pos in zip(patterns, offsets)
    )
    windows = _pack_byte_windows(
        "".join(context.ljust(_WINDOW_SIZE) for context in contexts)
    )
    widths = np.array([len(gram) for gram in grams])
    starts = np.arange(len(grams)) * _WINDOW_SIZE + _SIDE
    hashes = np.zeros(len(grams), np.uint64)
    for width in set(widths.tolist()) - {0}:
        hashes[widths == width] = _gram_hashes(windows, width)[starts[widths == width]]
    bare_hashes = _anchor_hashes(hashes, reaches, reaches)
    shaped_hashes = _anchor_hashes(
        hashes + _context_hashes(windows, starts, widths, masks), before, after
    )
    hash_columns = [
        [_FREQUENCY_WEIGHTS[len(gram)] for gram in grams],
        hashes.view(np.int64),
        bare_hashes,
        shaped_hashes,
    ]
    return pa.record_batch(
        [*map(list, columns), *hash_columns],
        pa.schema([*_CANDIDATE_SCHEMA, *_HASH_SCHEMA]),
    )


def _probe_bloom_filter(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the positions whose hash passes the filter. A single-bit pre-check rejects most."""
    probed_words = words.view(np.uint64).take(hashes.view(np.int64) & (len(words) - 1))
    candidates = np.flatnonzero(((probed_words >> (hashes >> 58)) & 1).astype(bool))
    return candidates[might_contain(words, hashes[candidates].view(np.int64))]


class _AnchorFilter(NamedTuple):
    """Anchor data broadcast to every task. Each field has a bounded size.

    `words` is the Bloom filter. `shapes` holds the `_SHAPE_FIELDS` columns, aligned with the sorted
    hashes in `grams`. `reaches` maps every width in use to the reaches (powers of two) of its
    anchors that have no shape.
    """

    words: np.ndarray
    grams: np.ndarray
    shapes: list[np.ndarray]
    reaches: dict[int, list[int]]


def _generate_probes(
    windows: np.ndarray, n_positions: int, width: int, anchor_filter: _AnchorFilter
) -> Iterator[tuple]:
    """Yield arrays of position, hash, `before` and `after` for the anchors to probe in a block."""
    hashes = _gram_hashes(windows, width)[_SIDE : _SIDE + n_positions]
    positions = _probe_bloom_filter(hashes, anchor_filter.words)
    hashes = hashes[positions]
    for reach in anchor_filter.reaches[width]:
        extents = np.full(len(positions), reach)
        yield positions, _anchor_hashes(hashes, reach, reach), extents, extents
    first, stop = (
        anchor_filter.grams.searchsorted(hashes, side) for side in ("left", "right")
    )
    ends = np.cumsum(stop - first)
    n_probes = np.sum(stop - first)
    # A q-gram may have many shapes, so generate the (position, shape) pairs in batches.
    for start in range(0, n_probes, _BLOCK_CHARS):
        probe_idx = np.arange(start, min(start + _BLOCK_CHARS, n_probes))
        hit_idx = np.searchsorted(ends, probe_idx, "right")
        shape_idx = stop[hit_idx] - ends[hit_idx] + probe_idx
        before, after, masks = (column[shape_idx] for column in anchor_filter.shapes)
        contexts = _context_hashes(windows, positions[hit_idx] + _SIDE, width, masks)
        yield positions[hit_idx], _anchor_hashes(
            hashes[hit_idx] + contexts, before, after
        ), before, after


def _find_candidate_hits(
    texts: list[str], anchor_filter: _AnchorFilter
) -> Iterator[tuple]:
    """Yield the text index and the `_HIT_SCHEMA` values for each possible anchor occurrence."""
    ends = np.cumsum([len(text) for text in texts])
    n_chars = sum(map(len, texts))
    padded = "".join([" " * _SIDE, *texts, " " * (_SIDE + 15)])
    for block_start in range(0, n_chars, _BLOCK_CHARS):
        windows = _pack_byte_windows(
            padded[block_start : block_start + _BLOCK_CHARS + 2 * _SIDE + 15]
        )
        n_positions = min(_BLOCK_CHARS, n_chars - block_start)
        hits = set()
        for width in anchor_filter.reaches.keys() - {0}:
            for positions, hashes, *extents in _generate_probes(
                windows, n_positions, width, anchor_filter
            ):
                is_hit = might_contain(anchor_filter.words, hashes)
                starts = block_start + positions[is_hit]
                text_indices = np.searchsorted(ends, starts, "right")
                columns = (
                    text_indices,
                    ends[text_indices] - starts,
                    *(c[is_hit] for c in (hashes, *extents)),
                )
                for text_idx, remaining, anchor, before, after in zip(
                    *[c.tolist() for c in columns]
                ):
                    text = texts[text_idx]
                    pos = len(text) - remaining
                    snippet = text[max(pos - before, 0) : pos + width + after]
                    hits.add((text_idx, anchor, min(pos, before), snippet))
        yield from sorted(hits)
    # A wildcard-only pattern matches the longest line if it matches any line.
    reaches = anchor_filter.reaches.get(0, [])
    anchors = [
        _anchor_hashes(np.zeros(1, np.uint64), reach, reach).item() for reach in reaches
    ]
    for text_idx, text in enumerate(texts if reaches else ()):
        longest_line = max(text.split("\n"), key=len)
        yield from (
            (text_idx, anchor, 0, longest_line[:reach])
            for anchor, reach in zip(anchors, reaches)
        )


def _allocate_shapes(anchors: DataFrame) -> tuple[Column, dict[int, list[int]]]:
    """Return a predicate for the anchors that get a shape, and the others' reaches by width.

    Short q-grams take priority because they are the most likely to occur by chance.
    """
    width, capacity = F.length("gram"), _MAX_SHAPES
    is_shaped, reaches = F.lit(False), {}
    by_width = anchors.groupBy(width).agg(F.count("*"), F.collect_set("reach"))
    for group_width, n_anchors, group_reaches in sorted(by_width.collect()):
        n_shaped = min(n_anchors, capacity) if group_width else 0
        is_sampled = F.pmod(F.xxhash64("pattern"), F.lit(n_anchors)) < n_shaped
        is_shaped |= (width == group_width) & is_sampled
        reaches[group_width] = group_reaches if n_shaped < n_anchors else []
        capacity -= n_shaped
    return is_shaped, reaches


class PatternIndex:
    """Case-sensitive search index over the distinct non-null patterns of a one-column DataFrame.

    `wildcard` matches any single character except a line feed. All other characters are literal.
    """

    def __init__(self, patterns: DataFrame, wildcard: str | None = None):
        def generate_candidates(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            values = (pattern for batch in batches for pattern in batch[0].to_pylist())
            candidates = (
                anchor
                for pattern in values
                for anchor in _candidate_anchors(pattern, wildcard)
            )
            return map(_hash_candidates, batched(candidates, _ROWS_PER_BATCH))

        valid_patterns = (
            patterns.toDF("pattern").dropna().select(F.make_valid_utf8("pattern"))
        )
        schema = from_arrow_schema(pa.schema([*_CANDIDATE_SCHEMA, *_HASH_SCHEMA]))
        candidates = materialize(
            valid_patterns.mapInArrow(generate_candidates, schema), "anchor-choices"
        )
        gram_counts = materialize(
            candidates.groupBy("gram").count().where("count > 1"), "shared-grams"
        )
        with_counts = lookup_join(
            candidates, gram_counts, ["gram"], "left", spread_by=["pattern"]
        )
        cost = (F.coalesce("count", F.lit(1)) * F.col("commonness")).alias("cost")
        anchor_columns = (
            "gram_hash",
            "bare_hash",
            "shaped_hash",
            "gram",
            "reach",
            "offset",
            *_SHAPE_FIELDS,
        )
        best = F.min(F.struct(cost, *anchor_columns)).alias("best")
        anchors = with_counts.groupBy("pattern").agg(best).select("pattern", "best.*")
        anchors = materialize(anchors, "anchors")
        is_shaped, reaches = _allocate_shapes(anchors)
        anchor_hash = F.when(is_shaped, F.col("shaped_hash")).otherwise(
            F.col("bare_hash")
        )
        anchors = anchors.withColumn("anchor_hash", anchor_hash)
        hashes = anchors.select(
            F.explode(F.array("gram_hash", "anchor_hash")).alias("hash")
        )
        shape_table = (
            anchors.where(is_shaped)
            .select("gram_hash", *_SHAPE_FIELDS)
            .distinct()
            .toArrow()
        )
        grams = shape_table["gram_hash"].to_numpy().view(np.uint64)
        order = grams.argsort()
        shapes = [shape_table[name].to_numpy()[order] for name in _SHAPE_FIELDS]
        anchor_filter = _AnchorFilter(
            build_bloom_filter(hashes, hashes.hash), grams[order], shapes, reaches
        )

        self._wildcard = wildcard
        self._anchors = anchors.select("anchor_hash", "offset", "pattern")
        # Broadcast a plain tuple so executors can unpickle it without this package installed.
        self._sieve = anchors.sparkSession.sparkContext.broadcast(tuple(anchor_filter))

    def matches(self, rows: DataFrame, text: str) -> DataFrame:
        """Return each `pattern` found in the column named by `text`, with the row's other columns.

        A pattern that occurs several times may produce several rows, and a null text produces none.
        `rows` may be a streaming DataFrame.
        """
        passthrough = rows.drop(text)
        broadcast_filter = self._sieve

        def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                candidates = _find_candidate_hits(
                    batch["text"].to_pylist(), _AnchorFilter(*broadcast_filter.value)
                )
                for hits in batched(candidates, _ROWS_PER_BATCH):
                    row_indices, *columns = map(list, zip(*hits))
                    arrays = map(pa.array, columns, _HIT_SCHEMA.types)
                    yield pa.record_batch(
                        [batch["row"].take(row_indices), *arrays],
                        ["row", *_HIT_SCHEMA.names],
                    )

        inputs = rows.where(F.col(text).isNotNull()).select(
            F.struct(*passthrough.columns).alias("row"),
            F.make_valid_utf8(text).alias("text"),
        )
        hits = inputs.mapInArrow(
            scan, StructType([inputs.schema["row"], *from_arrow_schema(_HIT_SCHEMA)])
        )
        return (
            self._with_patterns(hits).where(self._is_match()).select("row.*", "pattern")
        )

    def _with_patterns(self, hits: DataFrame) -> DataFrame:
        join_keys = ["anchor_hash"]
        anchors = self._anchors
        join = partial(lookup_join, on=join_keys, spread_by=["row", "snippet"])
        if hits.isStreaming or fits_broadcast(anchors):
            return join(hits, anchors)
        # Materialize the hits so the planner knows their size and can broadcast them if small.
        hits = materialize(hits, "anchor-hits")
        if fits_broadcast(hits):
            return join(hits, anchors)
        # Broadcast the short patterns with the most hits, so only the remaining hits are shuffled.
        hit_counts = (
            hits.where(F.length("snippet") <= _WINDOW_SIZE).groupBy(join_keys).count()
        )
        hot_keys = (
            hit_counts.where("count > 1")
            .orderBy(F.desc("count"), *join_keys)
            .limit(_MAX_ANCHORS_PER_TASK)
        )
        hot_anchors = materialize(
            anchors.join(F.broadcast(hot_keys), join_keys, "left_semi"), "busy-anchors"
        )
        if not fits_broadcast(hot_anchors):
            return join(hits, anchors)
        remaining_hits = hits.join(F.broadcast(hot_anchors), join_keys, "left_anti")
        return join(hits, hot_anchors).unionByName(join(remaining_hits, anchors))

    def _is_match(self) -> Column:
        pattern = F.col("pattern")
        start = F.col("at") - F.col("offset")
        candidate = F.substr("snippet", start + 1, F.length(pattern))

        def is_char_match(expected: Column, actual: Column) -> Column:
            return (expected == actual) | (
                (expected == self._wildcard) & (actual != "\n")
            )

        is_match = candidate == pattern
        if self._wildcard:
            char_matches = F.zip_with(
                F.split(pattern, ""), F.split(candidate, ""), is_char_match
            )
            is_match |= (F.length(candidate) == F.length(pattern)) & F.array_min(
                char_matches
            )
        return (start >= 0) & is_match
