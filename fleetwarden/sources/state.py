"""Keyed state stored as Parquet and bucketed by a hash of the key.

Each bucket is a partition of a `Table`. Updates are copy-on-write: a batch reads the affected
buckets, merges in its rows and rewrites them, so reading the state is a plain scan.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwarden.functions import ColumnOrName, as_column
from fleetwarden.functions.paths import safe_folder_name
from fleetwarden.operators.keyed import latest_per_key, estimate_size_bytes
from fleetwarden.sources.store import Table

_BUCKET = "_bucket"
_MIN_BUCKET_ROWS = 2000


def buckets_for(n_rows: float) -> int:
    """Return a power-of-two bucket count. Bucket count and size both scale with `sqrt(n_rows)`.

    This balances the files written by a large batch against the rows rewritten by a small one.
    """
    return 1 << int(min(n_rows / _MIN_BUCKET_ROWS, math.sqrt(n_rows) / 8)).bit_length()


def _estimate_stored_rows(
    stored: DataFrame, batch: DataFrame, n_batch_rows: int
) -> int:
    """Estimate the stored row count from file sizes.

    Row size is taken from the batch if it is cached, materialized and has the same columns. This
    underestimates the count, as files are compressed. Otherwise, use the byte count as an upper bound.
    """
    has_row_stats = batch.is_cached and batch.columns == stored.columns
    # Only a new query plan picks up the actual size of the cache.
    row_bytes = (
        estimate_size_bytes(batch.select("*")) // n_batch_rows if has_row_stats else 1
    )
    return estimate_size_bytes(stored) // max(row_bytes, 1)


class KeyedState:
    """A state table with one row per `key`. All writes are idempotent.

    Rows are bucketed by `bucket_by`, which defaults to the key. If `within` is set, e.g. to a scan
    or a day, each of its values gets separate buckets, so a batch does not rewrite the files of
    other values. Both must be functionally dependent on the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        *,
        bucket_by: Sequence[str] = (),
        within: ColumnOrName | None = None,
    ):
        self.key = list(key)
        self.table = Table(spark, path, schema, partition_by=_BUCKET)
        self._bucket_by = list(bucket_by or key)
        self._within = (
            F.lit("all") if within is None else as_column(within).cast("string")
        )

    @property
    def n_buckets(self) -> int:
        """The number of buckets, as recorded in the latest commit marker."""
        return int(self.table.last_note() or 1)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.table.read()

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read only the buckets that the given rows map to."""
        if not self.table.exists():
            return self.read()
        bucket_ids = rows.select(self._bucket(self.n_buckets).alias(_BUCKET))
        return self.table.read(self.table.partitions_of(bucket_ids))

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace rows by key. Input keys must be unique."""
        self._merge(
            rows, lambda old, new: new.unionByName(old.join(new, self.key, "anti"))
        )

    def insert_new(self, rows: DataFrame) -> None:
        """Insert the rows whose key does not exist yet. Input keys must be unique."""
        self._merge(
            rows, lambda old, new: old.unionByName(new.join(old, self.key, "anti"))
        )

    def upsert_newer(self, rows: DataFrame, *version: str) -> None:
        """Upsert rows, keeping the highest version per key regardless of batching or duplicates."""
        self._merge(
            rows,
            lambda old, new: latest_per_key(old.unionByName(new), self.key, *version),
        )

    def rewrite(
        self, batch: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the buckets affected by `batch`, applying `transform` to their stored rows.

        If both their size and their row count require more buckets, the whole table is rebucketed.
        """
        n_buckets = self.n_buckets
        bucket = self._bucket(n_buckets)
        affected_buckets = (
            batch.groupBy(safe_folder_name(bucket), self._within).count().collect()
        )
        if not affected_buckets:
            return
        partitions, groups, counts = zip(*affected_buckets)
        stored = self.table.read(partitions)

        def required_buckets(n_stored: int) -> int:
            return buckets_for((n_stored + sum(counts)) / len(set(groups)))

        # An exact count scans the stored buckets again, so only run it when a split is likely.
        may_split = (
            required_buckets(_estimate_stored_rows(stored, batch, sum(counts)))
            > n_buckets
        )
        if may_split and (n_required := required_buckets(stored.count())) > n_buckets:
            n_buckets = n_required
            partitions = self.table.partitions()
            stored = self.read()
            bucket = self._bucket(n_required)
        else:
            # Overwriting a bucket that was not read would drop its existing rows.
            error = F.raise_error(F.lit("A row lies outside the touched buckets"))
            bucket = F.when(
                safe_folder_name(bucket).isin(*partitions), bucket
            ).otherwise(error)
        rows = transform(stored).withColumn(_BUCKET, bucket).hint("rebalance", _BUCKET)
        self.table.replace(rows, partitions=partitions, note=str(n_buckets))

    def _merge(
        self, rows: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        updates = rows.to(self.table.schema).persist()
        try:
            self.rewrite(updates, lambda stored: merge(stored, updates))
        finally:
            updates.unpersist()

    def _bucket(self, n_buckets: int) -> Column:
        columns = [
            F.col(name).cast(self.table.schema[name].dataType)
            for name in self._bucket_by
        ]
        return F.concat_ws(
            ".", self._within, F.pmod(F.xxhash64(*columns), F.lit(n_buckets))
        )
