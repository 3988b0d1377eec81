"""Helpers for processing text with NumPy and Arrow in size-bounded batches."""

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use roughly a dozen times as much memory as the batch's text.
BATCH_BYTES = 2 << 20

# Spark defaults to 64 MiB Arrow batches, and the JVM and Python each hold several copies.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 8 << 20

# Writer options for multi-megabyte rows. By default, Parquet buffers 100 rows before a size check.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.block.row.count.limit": 16,
    "compression": "zstd",
}

Columns = Sequence[pa.Array | np.ndarray | Sequence]


def chunk_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous index ranges that may exceed `limit` by less than one item."""
    batch_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(sizes)]
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, converting small slices at a time because rows may be large."""
    for batch in batches:
        step = max(1, len(batch) * BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )


def release_memory() -> None:
    """Release freed memory to the OS, so idle workers do not stay at peak usage indefinitely."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `mapInArrow`, but `func` yields plain lists of columns in schema order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                _to_arrow_arrays(columns, arrow_schema), names=arrow_schema.names
            )
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def _to_arrow_arrays(columns: Columns, schema: pa.Schema) -> list[pa.Array]:
    return [
        pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]


def with_text_last(
    rows: DataFrame, keep: Sequence[str], column: str = "text"
) -> DataFrame:
    """Select the `keep` columns followed by the text, coerced to non-null, valid UTF-8.

    Also sets the session's Arrow batch byte limit if it is not already configured.
    """
    if rows.sparkSession.conf.get(_TRANSFER_SETTING, None) is None:
        rows.sparkSession.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    passthrough = [F.col("`" + name.replace("`", "``") + "`") for name in keep]
    selected = rows.select(
        *passthrough, F.make_valid_utf8(F.coalesce(column, F.lit("")))
    )
    return selected.toDF(*(f"c{i}" for i in range(len(keep) + 1)))


def small_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield the columns of `with_text_last` batches in row slices of about `limit` text bytes."""
    for batch in batches:
        for start, end in chunk_ranges_by_size(
            pc.binary_length(batch.columns[-1]).to_numpy(), limit
        ):
            yield batch.slice(start, end - start).columns


def expand_texts(
    rows: DataFrame,
    func: Callable[[pa.Array], tuple[np.ndarray | None, Columns]],
    schema: str,
    keep: Sequence[str],
    column: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Flat-map each text to zero or more rows, each prefixed with its input row's `keep` columns.

    Given a batch of texts, `func` returns the input index of each output row (None for a one-to-one
    mapping) and the columns defined by `schema`.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)
    keep = [name for name in keep if name.lower() not in arrow_schema.names]
    input_df = with_text_last(rows, keep, column)
    output_schema = StructType(input_df.schema.fields[:-1] + result_schema.fields)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for *passthrough, texts in small_batches(batches, batch_bytes):
            indices, columns = func(texts)
            passthrough = (
                passthrough
                if indices is None
                else [arr.take(indices) for arr in passthrough]
            )
            yield pa.record_batch(
                passthrough + _to_arrow_arrays(columns, arrow_schema),
                names=output_schema.names,
            )
            pa.default_memory_pool().release_unused()
        release_memory()

    return input_df.mapInArrow(process_partition, output_schema).toDF(
        *keep, *arrow_schema.names
    )


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    keep: Sequence[str],
    column: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return each row's `keep` columns plus the `schema` columns computed from its text."""
    return expand_texts(
        rows, lambda texts: (None, func(texts)), schema, keep, column, batch_bytes
    )
