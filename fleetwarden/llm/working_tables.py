"""Corpus-sized intermediate tables that free their disk space as early as possible."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fleetwarden.sources.folders import escape_glob
from fleetwarden.sources.scratch import scratch_folder


def _clone_session_with_shuffle_cleanup(source_session: SparkSession) -> SparkSession:
    """Clone a session and configure it to delete shuffle files as soon as each query ends."""
    spark = source_session.newSession()
    for key, value in source_session.conf.getAll.items() - spark.conf.getAll.items():
        spark.conf.set(key, value)
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    return spark


class WorkingTable:
    """A DataFrame materialized once to a new, private scratch folder and exposed as `rows`."""

    def __init__(self, rows: DataFrame, purpose: str, options: Mapping | None = None):
        spark = rows.sparkSession
        view_name = f"working_{uuid.uuid4().hex}"
        self._folder = scratch_folder(spark, purpose)
        rows.createGlobalTempView(view_name)
        try:
            global_view = (
                f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
            _clone_session_with_shuffle_cleanup(spark).table(global_view).write.options(
                **options or {}
            ).parquet(self._folder)
        finally:
            spark.catalog.dropGlobalTempView(view_name)
        self.rows = spark.read.schema(rows.schema).parquet(escape_glob(self._folder))

    def discard(self) -> None:
        """Delete the scratch folder. Any DataFrame derived from it must be materialized first."""
        spark = self.rows.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
