"""Helpers for starting streaming queries.

`every` is the trigger interval. If it is None, a query processes the available data and stops.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fleetwarden.sources.folders import Folder, escape_glob
from fleetwarden.sources.store import empty_dataframe


def _start(
    writer: DataStreamWriter, checkpoint: str, every: timedelta | None
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if every is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{every.total_seconds()} seconds").start()


def start_stream(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame], None],
    every: timedelta | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch. The last batch may be replayed after a restart."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    return _start(writer, f"{output}/checkpoint", every)


@dataclass(frozen=True)
class ParquetSink:
    """A folder appended to by Spark's built-in file sink. Reads see only committed batches."""

    spark: SparkSession
    path: str
    schema: str

    def __post_init__(self):
        # Spark would treat such a path as a glob and bypass the sink's log of committed files.
        if escape_glob(self.path) != self.path:
            raise ValueError(
                f"A stream's folder may not hold any of \\*?[]{{}}: {self.path}"
            )

    def fill_from(self, stream: DataFrame, every: timedelta | None) -> StreamingQuery:
        """Append the stream's rows with exactly-once semantics across restarts."""
        writer = stream.to(StructType.fromDDL(self.schema)).writeStream.format(
            "parquet"
        )
        return _start(writer.option("path", self.path), self._checkpoint, every)

    def read(self) -> DataFrame:
        """Read the rows committed so far."""
        if not Folder(self.spark, self.path).has(""):
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self) -> DataFrame:
        """Read the sink as a stream. The query that writes to it must already have started."""
        return self.spark.readStream.schema(self.schema).parquet(self.path)

    def state(self) -> DataFrame | None:
        """Read the writing query's state store, or return None if no batch has been committed."""
        if not any(
            Folder(self.spark, self._checkpoint).find_backwards("commits/[0-9]*")
        ):
            return None
        return self.spark.read.load(self._checkpoint, "statestore")

    @property
    def _checkpoint(self) -> str:
        return f"{self.path}_checkpoint"


class Streams:
    """A group of streaming queries managed as one job."""

    def __init__(self, *queries: StreamingQuery):
        self.queries = queries

    def awaitTermination(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()
