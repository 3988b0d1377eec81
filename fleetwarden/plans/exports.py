"""Storage for database exports.

Rows are partitioned by run rather than by database: most databases are tiny, and the overhead of
millions of small files would outweigh the data. Rows are sorted within each file but not shuffled,
so Parquet statistics let a restore read only the few files that contain the database. A manifest
maps each database to the run it is restored from and is the source of truth for what is published.
Each JSON value is shredded into its own Parquet column so that it can be read independently.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwarden.operators.backups.columnar import (
    SHREDDED_SCHEMA,
    member_columns,
    shred,
    unshred,
    with_payload_bytes,
)
from fleetwarden.operators.backups.databases import DATABASE_KEY
from fleetwarden.operators.backups.exports import (
    ROW_KEY,
    TABLE_KEY,
    check_readable,
    export_outcomes,
    filter_by_databases,
    with_export_errors,
)
from fleetwarden.operators.keyed import join_totals
from fleetwarden.sources.fleet import SCHEMAS
from fleetwarden.sources.scratch import materialize
from fleetwarden.sources.state import KeyedState
from fleetwarden.sources.store import Table

_METRIC_COLUMNS = "n_tables bigint, n_rows bigint, payload_bytes bigint"
OUTCOMES_SCHEMA = f"server string, db_name string, ok boolean, {_METRIC_COLUMNS}, error string, run bigint"
PUBLISHED_SCHEMA = f"server string, db_name string, run bigint, {_METRIC_COLUMNS}"


def matches_names(*names: str) -> Column:
    """Build a predicate matching the given server, database and optional table name."""
    return reduce(
        lambda a, b: a & b,
        (F.col(column) == name for column, name in zip(TABLE_KEY, names)),
    )


class ExportStore:
    """Database exports in a backup folder. Higher run numbers are more recent."""

    def __init__(self, spark: SparkSession, folder: str):
        row_schema = (
            SCHEMAS["db_rows"].replace("payload string", SHREDDED_SCHEMA)
            + ", run bigint"
        )
        self.rows = Table(
            spark, f"{folder}/rows", row_schema, partition_by="run", sort_by=ROW_KEY
        )
        self.outcomes = Table(
            spark, f"{folder}/outcomes", OUTCOMES_SCHEMA, partition_by="run"
        )
        self.published = KeyedState(
            spark, f"{folder}/published", PUBLISHED_SCHEMA, DATABASE_KEY
        )

    def export(self, databases: DataFrame, rows: DataFrame, run: int) -> DataFrame:
        """Write and publish a run, and return the outcome of each database."""
        outcomes = self.write_run(databases, rows, run)
        self.publish(run)
        return outcomes

    def write_run(
        self,
        databases: DataFrame,
        rows: DataFrame,
        run: int,
        find_errors: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Write the rows of readable databases, then write and return every database's outcome.

        A run interrupted before writing its outcomes is redone; a completed run is left unchanged.
        `find_errors` takes the written rows and returns any additional failed databases, each with
        an `error`.
        """
        partition = str(run)
        if not self.outcomes.has(partition):
            checked = materialize(check_readable(databases, rows), "checked-databases")
            readable_rows = filter_by_databases(
                rows, checked.filter("ok").select(*DATABASE_KEY)
            )
            self.rows.replace(
                shred(readable_rows).withColumn("run", F.lit(run)),
                partitions=[partition],
            )
            written_rows = self.rows.read([partition])
            checked = (
                with_export_errors(checked, find_errors(written_rows))
                if find_errors
                else checked
            )
            outcomes = export_outcomes(checked, with_payload_bytes(written_rows))
            self.outcomes.write_once(partition, outcomes.withColumn("run", F.lit(run)))
        return self.outcomes.read([partition]).drop("run")

    def publish(self, run: int) -> None:
        """Publish this run for the databases that succeeded. Others keep their last good export."""
        succeeded = self.outcomes.read([str(run)]).filter("ok")
        self.published.upsert_newer(succeeded, "run")

    def restorable(self, databases: DataFrame) -> DataFrame:
        """Return each database's published `run`, if any, and its restorable row count."""
        counts = (
            self.restore_all().groupBy(*DATABASE_KEY).agg(F.count("*").alias("n_rows"))
        )
        runs = self.published.read().select(*DATABASE_KEY, "run")
        return join_totals(databases.select(*DATABASE_KEY), counts).join(
            runs, DATABASE_KEY, "left"
        )

    def restore_all(self) -> DataFrame:
        """Return the rows of every database's published export, with their source `run`."""
        return unshred(self._published_rows())

    def member_everywhere(self, member_name: str) -> DataFrame:
        """Return the row key and JSON `value` for every published row with the given member."""
        rows = self._published_rows().filter(F.array_contains("names", member_name))
        return rows.select(
            *ROW_KEY, member_columns(rows, [member_name])[member_name].alias("value")
        )

    def unpublished_folders(self) -> list[str]:
        """List the data folders that no restore reads. They are safe to delete between runs."""
        return self.rows.superseded(
            in_use=self.rows.partitions_of(self.published.read())
        )

    def published_run(self, server: str, db_name: str) -> int:
        """Return the run number of a database's published export."""
        key_df = (
            self.rows.spark.range(1)
            .select(F.lit(server), F.lit(db_name))
            .toDF(*DATABASE_KEY)
        )
        entry = (
            self.published.read_around(key_df)
            .filter(matches_names(server, db_name))
            .first()
        )
        if entry is None:
            raise LookupError(f"No export of {db_name!r} on {server!r} is published")
        return entry.run

    def restore(self, server: str, db_name: str) -> DataFrame:
        """Return the rows of one database's published export."""
        rows = self.rows.read([str(self.published_run(server, db_name))])
        return unshred(rows.filter(matches_names(server, db_name))).drop("run")

    def restore_column(
        self, server: str, db_name: str, table_name: str, member_name: str
    ) -> DataFrame:
        """Return each `row_id` of a published table with one member's original JSON `value`."""
        rows = self.rows.read([str(self.published_run(server, db_name))])
        rows = rows.filter(matches_names(server, db_name, table_name))
        return rows.select(
            "row_id", member_columns(rows, [member_name])[member_name].alias("value")
        )

    def _published_rows(self) -> DataFrame:
        published = self.published.read().select(*DATABASE_KEY, "run")
        return filter_by_databases(
            self.rows.read(self.rows.partitions_of(published)), published
        )
