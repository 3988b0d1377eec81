"""Multi-stage shuffle that routes integer arrays to any number of shards as compressed rows.

If every task sent a row to every shard, the row count would grow quadratically with corpus size and
each row would hold only a value or two. Instead, each task sends to at most `fan_out` others, which
coalesce their input and forward it, as in a butterfly network. Payloads are sorted by content hash
before coalescing, so a retried task emits the same rows to the same destinations.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwarden.llm.batches import Columns, map_batches, iter_rows

FAN_OUT = 128

_MAX_BUFFERED_VALUES = 1 << 22

# Each array has one column per entry. The first row holds the destination shard ids.
Producer = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers one byte plane at a time. Small positive values compress best."""
    values = values.astype("<u8")
    width = max(math.ceil(int(values.max(initial=0)).bit_length() / 8), 1)
    byte_planes = values.view(np.uint8).reshape(-1, 8).T[:width]
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [bytes([width])]
    for plane in byte_planes:
        chunks += stream.compress(plane.tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of `pack` into an int64 array."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packed[1:])
    values = np.zeros(len(data) // packed[0], np.int64)
    for plane in reversed(np.split(np.frombuffer(data, np.uint8), packed[0])):
        values <<= 8
        values |= plane
    return values


def group_indices_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard id with the indices where it occurs, both in ascending order."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(shards[order], prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(shards)]):
        yield int(shards[order[start]]), order[start:end]


def _emit_shard_payloads(
    produce: Producer, span: int, n_shards: int, batches: Iterator
) -> Iterator[Columns]:
    """Split each array into one payload per range of `span` shards, sent to a task in that range."""
    partition_id = TaskContext.get().partitionId()
    for entries in produce(batches):
        payloads = [
            (
                first_shard + partition_id % min(span, n_shards - first_shard),
                [*map(pack, entries[:, indices])],
            )
            for first_shard, indices in group_indices_by_shard(
                entries[0] // span * span
            )
        ]
        if payloads:
            yield list(zip(*payloads))


def _coalesce_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for _, payload in iter_rows(batches):
        buffer.append(np.stack([*map(unpack, payload)]))
        if (size := size + buffer[-1].size) >= _MAX_BUFFERED_VALUES:
            yield np.hstack(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.hstack(buffer)


def route_to_shards(
    source: DataFrame,
    produce: Producer,
    build_rows: Callable[[np.ndarray], Iterable[tuple]],
    schema: str,
    n_shards: int,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Shuffle entries into arrays covering at most `fan_out` shards, then apply `build_rows` to each."""
    span = 1
    while span * fan_out < n_shards:
        span *= fan_out
    while span > 1:
        emit_payloads = partial(_emit_shard_payloads, produce, span, n_shards)
        payloads = map_batches(source, emit_payloads, "task int, parcel array<binary>")
        repartitioned = payloads.repartitionById(n_shards, "task")
        source = repartitioned.sortWithinPartitions(F.xxhash64("parcel"))
        produce, span = _coalesce_payloads, span // fan_out

    def emit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            list(zip(*build_rows(entries)))
            for entries in produce(batches)
            if entries.size
        )

    return map_batches(source, emit_rows, schema)
