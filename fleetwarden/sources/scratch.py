"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

What is written here outlives any executor. Nothing here deletes it, because a result may still be
reading from it; give the folder an expiry rule.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetwarden.sources.folders import escape_glob


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetwarden-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch folder path."""
    return f"{_shared_folder(spark)}/fleetwarden/{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, purpose: str, options: Mapping | None = None
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    Unlike `checkpoint()`, this gives the optimizer accurate size statistics, so downstream joins
    are planned on actual sizes and estimation errors do not compound across steps.
    `options` are passed to the Parquet writer.
    """
    folder = scratch_folder(rows.sparkSession, purpose)
    rows.write.options(**options or {}).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for the duration of a `with` block, such as one micro-batch.

    Leaves no scratch files. Lineage is preserved, so partitions on a lost executor are recomputed.
    """
    try:
        rows.persist().count()
        # Force a new query plan: an existing one would not pick up the cache or its actual size.
        yield rows.select("*")
    finally:
        rows.unpersist()
