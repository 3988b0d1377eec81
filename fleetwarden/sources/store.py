"""Result tables stored as plain partitioned Parquet, with one marker per committed batch.

    findings/part=scan-20260419/batch=00000002-5f0c1d2e/*.parquet
    findings/_commits/00000002/00000002-5f0c1d2e

Readers see the latest committed batch of each partition. A failed job therefore leaves the table
unchanged, and a job can read a table while writing its next version. Files are never overwritten or
deleted. Concurrent writers to the same table are not supported.
"""

import secrets
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from fleetwarden.functions import ColumnOrName
from fleetwarden.functions.paths import safe_folder_name
from fleetwarden.sources.folders import Folder, escape_glob

PARTITION, BATCH = "part", "batch"

_COMMITS_DIR = "_commits"


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and prunes from joins."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(1).select(F.inline(F.lit(None).cast(ArrayType(schema)))).limit(0)


class Commits:
    """The commit log under a path. Batch IDs are `<sequence number>-<random token>[-<note>]`."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Folder(spark, path)

    def is_finished(self, batch: str) -> bool:
        """Return whether the batch has a commit marker."""
        return self.root.has(f"{_COMMITS_DIR}/{batch[:8]}/{batch}")

    def last(self) -> str | None:
        """Return the latest committed batch, using binary search to avoid listing the full log."""

        @cache
        def find_commit(seq: int) -> str | None:
            return next(self.root.find_backwards(f"{_COMMITS_DIR}/{seq:08d}/*"), None)

        upper_bound = 1
        while find_commit(upper_bound):
            upper_bound *= 2
        n_commits = bisect_left(
            range(1, upper_bound), True, key=lambda seq: not find_commit(seq)
        )
        return find_commit(n_commits) if n_commits else None

    @contextmanager
    def begin(self, note: str = "") -> Iterator[str]:
        """Yield the next batch ID and commit the batch if the block succeeds."""
        seq = f"{int((self.last() or '0')[:8]) + 1:08d}"
        batch = "-".join(filter(None, [seq, secrets.token_hex(4), note]))
        yield batch
        self.root.touch(f"{_COMMITS_DIR}/{seq}/{batch}")


class Table:
    """A stored table with a declared schema, updated by replacing entire partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        *,
        partition_by: ColumnOrName | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self._declared = schema
        self._partition = partition_by
        self._sort_by = list(sort_by)
        self._commits = Commits(spark, path)
        self._root = self._commits.root

    @cached_property
    def schema(self) -> StructType:
        """The declared schema. All columns are treated as nullable when stored in Parquet."""
        declared = self._declared
        return (
            StructType.fromDDL(declared)
            if isinstance(declared, str)
            else declared.toNullable()
        )

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._commits.last() is not None

    def last_note(self) -> str:
        """Return the latest commit's note, or an empty string if there is none."""
        return "".join((self._commits.last() or "").split("-", 2)[2:])

    def has(self, partition: str) -> bool:
        """Return whether the partition has been committed, even if it is empty."""
        return bool(self._current([partition]))

    def partitions(self) -> list[str]:
        """Return the sorted names of all committed partitions."""
        return sorted(self._current())

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the names of the partitions that the given rows belong to."""
        values = rows.select(self._partition).toDF("value").distinct()
        return [name for (name,) in values.select(safe_folder_name("value")).collect()]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        paths = [
            escape_glob(self._path(*entry))
            for entry in self._current(partitions).items()
        ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(
        self, rows: DataFrame, *, partitions: Iterable[str] = (), note: str = ""
    ) -> None:
        """Replace the partitions present in `rows`, or the entire table if it is unpartitioned.

        Partitions listed in `partitions` are replaced even if they receive no rows.
        """
        with self._commits.begin(note) as batch:
            if self._partition is None:
                self._sorted(rows.to(self.schema)).write.parquet(self._path("", batch))
                return
            part_cols = {
                PARTITION: safe_folder_name(self._partition),
                BATCH: F.lit(batch),
            }
            fields = [
                *self.schema,
                *(StructField(name, StringType()) for name in part_cols),
            ]
            rows = self._sorted(
                rows.withColumns(part_cols).to(StructType(fields)), *part_cols
            )
            rows.write.parquet(
                self._root.path, mode="append", partitionBy=list(part_cols)
            )
            for name in partitions:
                self._root.make(_folder(name, batch))

    def write_once(self, partition: str, rows: DataFrame) -> None:
        """Write a partition unless it already exists, using its name as the commit note."""
        if not self.has(partition):
            self.replace(rows, partitions=[partition], note=partition)

    def superseded(self, in_use: Collection[str] | None = None) -> list[str]:
        """List unreferenced batch folders, which are safe to delete while no job uses the table.

        If `in_use` is given, all partitions outside it are also treated as unreferenced.
        """
        unreferenced = set(self._written()) - self._current(in_use).items()
        return [self._path(*entry) for entry in sorted(unreferenced)]

    def unread_batches(self) -> list[str]:
        """List the batches, committed or not, that are not current for any partition."""
        return sorted(
            {batch for _, batch in self._written()} - set(self._current().values())
        )

    def _sorted(self, rows: DataFrame, *part_cols: str) -> DataFrame:
        return (
            rows.sortWithinPartitions(*part_cols, *self._sort_by)
            if self._sort_by
            else rows
        )

    def _path(self, partition: str, batch: str) -> str:
        return f"{self._root.path}/{_folder(partition, batch)}"

    def _values(self, pattern: str) -> Iterator[str]:
        return (name.partition("=")[2] for name in self._root.find_backwards(pattern))

    def _names(self, partitions: Collection[str] | None = None) -> Iterable[str]:
        if self._partition is None:
            return [""]
        return self._values(f"{PARTITION}=*") if partitions is None else partitions

    def _batches(self, partition: str) -> Iterator[str]:
        return self._values(_folder(escape_glob(partition), "*"))

    def _written(self) -> Iterator[tuple[str, str]]:
        return (
            (name, batch) for name in self._names() for batch in self._batches(name)
        )

    def _current(self, partitions: Collection[str] | None = None) -> dict[str, str]:
        """Map each partition to its latest committed batch, omitting partitions without one."""
        is_committed = cache(self._commits.is_finished)
        names = self._names(partitions)
        latest = {
            name: next(filter(is_committed, self._batches(name)), None)
            for name in names
        }
        return {name: batch for name, batch in latest.items() if batch}


def superseded_folders(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Yield the `Table.superseded` folders of every table in a job's output directory."""
    root = Folder(spark, output_dir)
    for name in sorted(root.find_backwards("*")):
        if root.has(f"{name}/{_COMMITS_DIR}"):
            is_partitioned = any(
                root.find_backwards(f"{escape_glob(name)}/{PARTITION}=*")
            )
            layout = {"partition_by": PARTITION} if is_partitioned else {}
            yield from Table(
                spark, f"{root.path}/{name}", StructType(), **layout
            ).superseded()


def _folder(partition: str, batch: str) -> str:
    return f"{PARTITION}={partition}/" * bool(partition) + f"{BATCH}={batch}"
