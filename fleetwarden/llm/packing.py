"""Pack tokenized documents into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacities: tokens, document pieces, and attention cost, which is the sum of
its pieces' squared lengths. Pieces are assigned, longest first, to the best-fitting sequence with
enough capacity in all three. A document is split only if it is longer than a sequence.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwarden.llm.batches import Columns, expand_texts
from fleetwarden.llm.token_ids import Encoder
from fleetwarden.llm.words import from_raw_bytes, counts_to_offsets, concat_ranges
from fleetwarden.sources.scratch import materialize

# Pieces are hash-partitioned into groups of about this size, and each group is packed by one task.
# Packing groups independently wastes less than one sequence per group.
PIECES_PER_GROUP = 30_000


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits of a sequence and the rule for choosing the best fit.

    `attention` defaults to the cost of one piece that fills the sequence. With each capacity
    normalized to 1, the `residual` rule minimizes the weighted sum of remaining capacity, and `dot`
    maximizes the weighted dot product of the piece's demand and the sequence's load.
    """

    tokens: int = 1024
    pieces: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: str = "residual"

    def __post_init__(self):
        if self.rule not in ("residual", "dot") or self.limits.min() < 1:
            raise ValueError(
                "The rule must be `residual` or `dot`, and every capacity at least 1"
            )

    @property
    def limits(self) -> np.ndarray:
        """The token, piece and attention limits."""
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.pieces, attention])

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.limits[2]))

    def misfit(self, remaining: np.ndarray, demand: np.ndarray) -> np.ndarray:
        """Score a piece's demand against each sequence's remaining capacity; lower is better."""
        weights = np.array(self.weights) / self.limits
        if self.rule == "dot":
            return ((remaining - self.limits) * (weights * demand / self.limits)).sum(
                axis=1
            )
        return ((remaining - demand) * weights).sum(axis=1)


def best_fit_decreasing(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence index and offset. `lengths` must be sorted in descending order.

    The best sequence for a piece stays best for the next of equal length while it has capacity, so
    all pieces of one length are placed in a single step. Ties go to the earliest opened sequence.
    """
    limits = capacity.limits
    remaining = np.tile(limits, (len(lengths), 1))
    n_open = 0
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    _, starts, counts = np.unique(-lengths, return_index=True, return_counts=True)
    for start, count in zip(starts.tolist(), counts.tolist()):
        length = int(lengths[start])
        if not 1 <= length <= capacity.longest_piece:
            raise ValueError(f"A piece of {length} tokens fits no sequence")
        demand = np.array([length, 1, length**2])
        feasible = np.flatnonzero(remaining[:n_open, 0] >= length)
        feasible = feasible[(remaining[feasible] >= demand).all(axis=1)]
        feasible = feasible[
            np.argsort(capacity.misfit(remaining[feasible], demand), kind="stable")
        ]
        targets = np.concatenate([feasible, np.arange(n_open, n_open + count)])[:count]
        cumulative_counts = np.minimum(
            counts_to_offsets((remaining[targets] // demand).min(axis=1)), count
        )
        n_assigned = np.diff(cumulative_counts)
        piece_slice = slice(start, start + count)
        sequences[piece_slice] = np.repeat(targets, n_assigned)
        offsets[piece_slice] = (
            limits[0]
            - remaining[sequences[piece_slice], 0]
            + length * concat_ranges(0, n_assigned)
        )
        remaining[targets] -= n_assigned[:, None] * demand
        n_open = max(n_open, sequences[piece_slice].max() + 1)
    return sequences, offsets


def tokenize_and_chunk(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into pieces that fit in a sequence.

    Only the first piece of a document may be shorter than the maximum. Each has a 0-based `piece`
    index, its `start` offset in the document, its `length` and its `ids` as little-endian uint32
    values. A null or empty text yields a single piece containing only `end_id`.
    """
    max_length = capacity.longest_piece

    def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, Columns]:
        ids, counts = encoder.encode(texts)
        ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
        counts = counts + 1
        n_pieces = -(-counts // max_length)
        text_indices = np.repeat(np.arange(len(texts)), n_pieces)
        piece = concat_ranges(0, n_pieces)
        end = counts[text_indices] - (n_pieces[text_indices] - 1 - piece) * max_length
        length = np.minimum(end, max_length)
        return text_indices, [
            piece,
            end - length,
            length,
            from_raw_bytes(ids, 4 * counts_to_offsets(length)),
        ]

    return expand_texts(
        docs, chunk_texts, "piece int, start long, length long, ids binary", keep
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset` within it.

    All other columns are preserved, but only lengths and keys are sent to the packing tasks. Pieces
    in a sequence are contiguous. Pieces of equal length are placed in order of `doc_id` (nulls
    last) and `piece`; duplicate rows are each packed. The result does not depend on how the input
    is partitioned.
    """
    row_and_id = F.struct("*").alias("row"), F.monotonically_increasing_id().alias(
        "number"
    )
    rows = pieces.drop("sequence_id", "offset").select(*row_and_id)
    rows = materialize(rows.withColumn("lot", F.xxhash64("row")), "pieces")
    n_groups = max(math.ceil(rows.count() / group_pieces), 1)
    sort_keys = [
        ("length", "descending"),
        *((column, "ascending") for column in ("doc_id", "piece", "lot")),
    ]

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(sort_keys)
        sequences, offsets = best_fit_decreasing(group["length"].to_numpy(), capacity)
        sequence_ids = sequences * n_groups + group["group"].to_numpy()
        return pa.table(
            {"number": group["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    group_id = F.pmod("lot", F.lit(n_groups)).alias("group")
    sizes = rows.select(
        group_id, "number", "lot", "row.length", "row.doc_id", "row.piece"
    )
    assignments = sizes.groupBy("group").applyInArrow(
        pack_group, "number long, sequence_id long, offset long"
    )
    return rows.join(assignments, "number").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its `ids` concatenated in order and its `pieces`.

    The piece offsets and lengths can be used to build an attention mask.
    """
    piece = F.struct(
        F.struct("offset", "length", "doc_id", "piece").alias("place"), "ids"
    )
    ordered = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return ordered.select(
        "sequence_id", ids.alias("ids"), F.col("parts.place").alias("pieces")
    )
