"""Occurrences of all phrases of a given length, stored as sorted runs.

A *run* holds the occurrences from about two million consecutive words. It is sorted by *piece* (a
text segment delimited by punctuation or line breaks) and position, and its columns are serialized
into one row. No piece spans two runs, so the merge join needs no shuffle, and runs are not
partitioned by word, language or source. A phrase is identified by a `code` within a run, and a
frequent phrase by an `item` id across runs.

The merge join encodes each pair of items as its flat index in a square matrix. That code is the
same in all runs, so it is the only key a longer phrase needs for the count and the semi-join.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwarden.llm.batches import (
    LARGE_ROW_PARQUET_OPTIONS,
    Columns,
    map_batches,
    release_memory,
    iter_rows,
    small_batches,
    with_text_last,
)
from fleetwarden.llm.words import counts_to_offsets, concat_ranges, split_words
from fleetwarden.llm.working_tables import WorkingTable

RUN_WORDS = 2_000_000

_PIECE_ENDS, _BLANKS = ".,;:!?\n\v\f\r", " \t"
_GROUPS_PER_BATCH = 1 << 17
# Above this many items (about three billion), pair codes overflow int64 and use decimals instead.
_MAX_ITEMS_FOR_INT64 = math.isqrt(1 << 63)


class Run(NamedTuple):
    """The columns of a run. Pieces are 1-based, and positions within a piece are 0-based."""

    piece: np.ndarray
    position: np.ndarray
    code: np.ndarray

    def packed(self) -> bytes:
        """Serialize the run using delta encoding, byte shuffling and Zstandard compression."""
        piece_deltas = np.diff(self.piece, prepend=np.int32(0))
        position_gaps = self.position - (piece_deltas == 0) * (
            np.roll(self.position, 1) + 1
        )
        columns = np.stack([piece_deltas, position_gaps, self.code], dtype="<i4")
        return zstandard.compress(columns.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)

    @classmethod
    def unpack(cls, packed: bytes) -> "Run":
        """Deserialize a run from the output of `packed`."""
        byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
            4, -1
        )
        piece_deltas, position_gaps, code = (
            np.stack(byte_planes, axis=1).view("<i4").reshape(3, -1)
        )
        run_offset = np.cumsum(position_gaps + 1, dtype=np.int32) - 1
        position = run_offset - np.maximum.accumulate(
            (piece_deltas > 0) * (run_offset - position_gaps)
        )
        return cls(np.cumsum(piece_deltas, dtype=np.int32), position, code)

    def extended(self, items: bytes, n_items: int) -> "Run":
        """Merge-join the run with itself on the same piece and the next position.

        Because the run is sorted, a row can only match the next row. The result contains phrases
        that are one word longer, encoded from the `items` of their head and tail.
        """
        left = np.flatnonzero(
            (np.diff(self.piece) == 0) & (np.diff(self.position) == 1)
        )
        code_dtype = np.int64 if n_items <= _MAX_ITEMS_FOR_INT64 else object
        item_ids = np.frombuffer(items, "<i8").astype(code_dtype)
        code = item_ids[self.code[left]] * n_items + item_ids[self.code[left + 1]]
        return Run(self.piece[left], self.position[left], code)


def _tokenize_words(
    langs: pa.Array, texts: pa.Array
) -> tuple[pa.Array, np.ndarray, pa.Array, np.ndarray]:
    """Return each text's language and word count, the words, and a mask of piece starts."""
    words = split_words(pc.ascii_lower(texts), _PIECE_ENDS + _BLANKS)
    is_end = bytes(chr(byte) in _PIECE_ENDS for byte in range(256))
    ends = np.flatnonzero(np.frombuffer(words.data.tobytes().translate(is_end), bool))
    is_piece_start = np.zeros(len(words.starts) + 1, bool)
    is_piece_start[np.searchsorted(words.starts, ends)] = is_piece_start[
        counts_to_offsets(words.counts)
    ] = True
    return (
        langs,
        words.counts,
        words.spelled(np.arange(len(words.starts))),
        is_piece_start[:-1],
    )


def _build_word_run(tokenized_batches: list[tuple]) -> Columns:
    langs, counts, words, is_piece_start = zip(*tokenized_batches)
    langs, words = (
        pa.concat_arrays(arrays).dictionary_encode() for arrays in (langs, words)
    )
    word_lang_ids = (
        langs.indices.to_numpy().astype(np.int64).repeat(np.concatenate(counts))
    )
    code, pairs = pd.factorize(word_lang_ids << 32 | words.indices.to_numpy())
    piece = np.cumsum(np.concatenate(is_piece_start), dtype=np.int32)
    run = Run(piece, concat_ranges(0, np.bincount(piece)), code)
    word_strings = words.dictionary.take(pairs & 0xFFFFFFFF).cast(pa.string())
    groups = (
        langs.dictionary.take(pairs >> 32),
        word_strings,
        pa.array(np.bincount(code)),
    )
    lang_totals = list(
        zip(langs.dictionary.to_pylist(), np.bincount(word_lang_ids).tolist())
    )
    list_columns = [
        pa.ListArray.from_arrays([0, len(pairs)], column) for column in groups
    ]
    return [[run.packed()], [lang_totals], *list_columns]


class Candidates:
    """Occurrences to be counted: either single words or extensions of the stored runs.

    For extensions, all item ids in the runs are less than `n_items`.
    """

    def __init__(self, runs: DataFrame, n_items: int | None = None):
        self.table = WorkingTable(runs, "occurrences", LARGE_ROW_PARQUET_OPTIONS)
        self.n_items = n_items
        self.runs = self.table.rows
        self.are_words = n_items is None

    @classmethod
    def of_words(cls, docs: DataFrame, run_words: int = RUN_WORDS) -> "Candidates":
        """Split the `text` of documents with a non-null `lang` into pieces and words."""

        def build_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            tokenized_batches, n_words = [], 0
            for langs, texts in small_batches(batches, min(run_words, 1 << 20)):
                tokenized_batches.append(_tokenize_words(langs, texts))
                n_words += len(tokenized_batches[-1][-1])
                if n_words >= run_words:
                    yield _build_word_run(tokenized_batches)
                    tokenized_batches, n_words = [], 0
            if n_words:
                yield _build_word_run(tokenized_batches)

        schema = (
            "occurrences binary, n_words map<string, long>, "
            "lang array<string>, phrase array<string>, count array<long>"
        )
        runs = map_batches(with_text_last(docs, ["lang"]), build_runs, schema)
        return cls(runs.withColumn("run", F.monotonically_increasing_id()))

    @property
    def key(self) -> list[str]:
        """The key columns of a phrase: text and language for words, or code for longer phrases."""
        return ["phrase", "lang"] if self.are_words else ["code"]

    def decoded(self, groups: DataFrame) -> DataFrame:
        """Replace the `code` of multi-word phrases with their `head` and `tail` item ids."""
        code, n_items = F.col("code"), F.lit(self.n_items)
        head = F.call_function("div", code, n_items)
        tail = (code % n_items).cast("long")
        return groups.withColumns({"head": head, "tail": tail}).drop("code")

    def word_totals(self) -> DataFrame:
        """Return the word count `n` per `lang`. Only valid for candidates built by `of_words`."""
        per_run = self.runs.select(F.explode("n_words").alias("lang", "n"))
        return per_run.groupBy("lang").agg(F.sum("n").alias("n"))

    def groups(self) -> DataFrame:
        """Return one row per `run` and `code`, with the phrase key and its `count` in that run."""
        if self.are_words:
            exploded = F.posexplode(F.arrays_zip(*self.key, "count")).alias(
                "code", "group"
            )
            return self.runs.select("run", exploded).select("run", "code", "group.*")

        n_items = self.n_items

        def count_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            for run_id, packed, items in iter_rows(batches):
                extended_run = Run.unpack(packed).extended(items, n_items)
                # Sorted groups compress better in the shuffle.
                codes, counts = np.unique(extended_run.code, return_counts=True)
                for start in range(0, len(codes), _GROUPS_PER_BATCH):
                    batch = slice(start, start + _GROUPS_PER_BATCH)
                    yield [
                        np.full(len(codes[batch]), run_id),
                        codes[batch],
                        counts[batch],
                    ]

        code_type = "long" if n_items <= _MAX_ITEMS_FOR_INT64 else "decimal(38, 0)"
        return map_batches(
            self.runs, count_phrases, f"run long, code {code_type}, count long"
        )

    def extend(self, frequent: DataFrame, n_items: int) -> "Candidates":
        """Build candidates for the next phrase length and discard the current working table.

        Only occurrences whose `run` and `code` are in `frequent` are kept, mapped to their `item`.
        """
        are_words = self.are_words
        prev_n_items = self.n_items

        def filter_run(runs: pa.Table, frequent: pa.Table) -> pa.Table:
            run, frequent = Run.unpack(
                runs["occurrences"][0].as_py()
            ), frequent.sort_by("code")
            run = (
                run
                if are_words
                else run.extended(runs["items"][0].as_py(), prev_n_items)
            )
            run = run._replace(
                code=pd.Index(frequent["code"].to_numpy()).get_indexer(run.code)
            )
            packed = Run(*(column[run.code >= 0] for column in run)).packed()
            release_memory()
            items = frequent["item"].to_numpy().astype("<i8").tobytes()
            return pa.table(
                {"run": runs["run"], "occurrences": [packed], "items": [items]}
            )

        codes = WorkingTable(frequent.select("run", "code", "item"), "frequent-codes")
        runs = (
            self.runs.select("run", "occurrences") if are_words else self.runs
        ).groupBy("run")
        schema = "run long, occurrences binary, items binary"
        filtered_runs = runs.cogroup(codes.rows.groupBy("run")).applyInArrow(
            filter_run, schema
        )
        next_candidates = Candidates(filtered_runs, n_items)
        codes.discard()
        self.table.discard()
        return next_candidates
