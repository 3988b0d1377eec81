"""Order-dependent operations that tolerate data skew.

A window partitioned only by key sends all of a key's rows to one task. Instead, these operations
split each key's rows into chunks, using a column that increases with the sort order. Chunks are
processed in parallel, and only one summary row per chunk is combined across a key's chunks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwarden.operators.keyed import MANY_SALTS, lookup_join, estimate_size_bytes
from fleetwarden.sources.scratch import materialize

ROWS_PER_CHUNK = 2_000_000

_SAMPLES_PER_CHUNK = 32
# Lower bound on the size of a row, regardless of compression.
_MIN_ROW_BYTES = 4

# Each entry has a within-chunk aggregate and a function to merge in the preceding chunks' result.
_RUNNING_AGGREGATES = {
    "min": (F.min, F.least),
    "sum": (F.sum, lambda chunk_sum, offset: chunk_sum + F.coalesce(offset, F.lit(0))),
}


@dataclass(frozen=True)
class ChunkedOrder:
    """A window spec that sorts each `key` by `order` and subpartitions it by the `chunk` column."""

    key: Sequence[str]
    order: Sequence[str]
    chunk: str

    def cut(self, rows: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
        """Add the `chunk` column, with about `rows_per_chunk` rows per chunk even for bursty data.

        Chunk boundaries come from a hash-based sample of each key's rows. Small keys get none, so
        overall there is one boundary per full chunk. Input smaller than a chunk is not sampled.
        """
        rows = rows.withColumn(self.chunk, F.lit(0))
        if estimate_size_bytes(rows) <= _MIN_ROW_BYTES * rows_per_chunk:
            return rows
        sort_key = F.struct(*self.order)
        n_samples = min(_SAMPLES_PER_CHUNK, rows_per_chunk)
        boundaries = (
            rows.filter(
                F.pmod(F.xxhash64(*self.key, sort_key), F.lit(rows_per_chunk))
                < n_samples
            )
            .withColumn(
                "_n",
                F.row_number().over(Window.partitionBy(*self.key).orderBy(sort_key)),
            )
            .filter(F.col("_n") % n_samples == 0)
            .groupBy(*self.key)
            .agg(F.sort_array(F.collect_list(sort_key)).alias("_starts"))
        )
        max_boundaries = boundaries.select(F.max(F.size("_starts"))).first()[0]
        if not max_boundaries:
            return rows
        boundaries = materialize(boundaries, "chunk-starts")
        chunked = lookup_join(
            rows, boundaries, self.key, "left", spread_by=self.order, salts=MANY_SALTS
        )
        # Binary search, one bit at a time, for the number of boundaries at or before each row.
        for bit in reversed(range(max_boundaries.bit_length())):
            candidate_chunk = F.col(self.chunk) + (1 << bit)
            reaches_boundary = F.get("_starts", candidate_chunk - 1) <= sort_key
            chunked = chunked.withColumn(
                self.chunk,
                F.when(reaches_boundary, candidate_chunk).otherwise(F.col(self.chunk)),
            )
        return chunked.select(*rows.columns)

    def running(
        self,
        rows: DataFrame,
        output_col: str,
        agg_name: str,
        value: Column,
        *,
        backwards: bool = False,
    ) -> DataFrame:
        """Add an inclusive running "min" or "sum" of `value`, in reverse order if `backwards`."""
        aggregate, combine = _RUNNING_AGGREGATES[agg_name]
        direction = F.desc if backwards else F.asc
        chunk_key = [*self.key, self.chunk]
        chunk_window = (
            Window.partitionBy(*chunk_key)
            .orderBy(*map(direction, self.order))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        preceding_chunks_window = (
            Window.partitionBy(*self.key)
            .orderBy(direction(self.chunk))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggregates = (
            rows.groupBy(*chunk_key)
            .agg(aggregate(value).alias("_total"))
            .select(
                *chunk_key,
                aggregate("_total").over(preceding_chunks_window).alias("_carried"),
            )
        )
        return (
            rows.withColumn("_own", aggregate(value).over(chunk_window))
            .join(prefix_aggregates, chunk_key)
            .select(
                *rows.columns,
                combine(F.col("_own"), F.col("_carried")).alias(output_col),
            )
        )

    def changes(self, rows: DataFrame, value_col: str, prev_col: str) -> DataFrame:
        """Return the rows where `value_col`, which must be non-null, differs from the previous row.

        The previous value is added as `prev_col`. Each key's first row is kept, with a null
        `prev_col`.
        """
        is_changed = ~F.col(value_col).eqNullSafe(F.col(prev_col))
        chunk_window = Window.partitionBy(*self.key, self.chunk).orderBy(*self.order)
        full_chunk_window = chunk_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        candidates = rows.withColumns(
            {
                prev_col: F.lag(value_col).over(chunk_window),
                "_closing": F.last(value_col).over(full_chunk_window),
            }
        ).filter(is_changed)
        # The first rows of a key's chunks share a window partition. All other rows already have
        # their previous value and stay partitioned by chunk.
        resolved_chunk = F.when(F.col(prev_col).isNotNull(), F.col(self.chunk))
        boundary_window = Window.partitionBy(*self.key, resolved_chunk).orderBy(
            self.chunk
        )
        return (
            candidates.withColumn(
                prev_col, F.coalesce(prev_col, F.lag("_closing").over(boundary_window))
            )
            .filter(is_changed)
            .drop("_closing")
        )
