"""Nightly database backup job and loading of the database catalog."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwarden.operators.backups.databases import (
    backup_summary,
    classify_databases,
    dump_files,
    orphan_dumps,
    user_databases,
)
from fleetwarden.plans.table_exports import TableExportStore
from fleetwarden.sources.fleet import Fleet
from fleetwarden.sources.jdbc import DatabaseSource
from fleetwarden.sources.scratch import materialize
from fleetwarden.sources.server_files import read_database_listings
from fleetwarden.sources.store import Table, empty_dataframe
from fleetwarden.tasks import run_concurrently

SKIPPED_SCHEMA = "server string, db_name string"
ORPHANS_SCHEMA = "server string, path string, db_name string, size_bytes bigint"
RUN_TOTALS_SCHEMA = (
    "server string, n_databases bigint, n_ok bigint, n_failed bigint, n_rows bigint, "
    "n_orphans bigint, status string"
)


class BackupTables:
    """Tables in a backup folder: the exports and the latest run's other results."""

    def __init__(self, spark: SparkSession, folder: str):
        self.exports = TableExportStore(spark, folder)
        self.skipped = Table(spark, f"{folder}/skipped_databases", SKIPPED_SCHEMA)
        self.orphans = Table(spark, f"{folder}/orphan_dumps", ORPHANS_SCHEMA)
        self.totals = Table(spark, f"{folder}/run_totals", RUN_TOTALS_SCHEMA)

    def servers_in_trouble(self) -> int:
        """Count the servers with a missing listing or a failed export in the latest run."""
        return self.totals.read().filter(F.col("status") != "OK").count()


def load_catalog(listings_folder: str, servers: DataFrame, output: str) -> Table:
    """Load text listings into the fleet catalog in `output`, recording failed ones as errors."""
    fleet = Fleet(servers.sparkSession, output)
    catalog = fleet.loaded("db_catalog", "listed boolean", "error string")
    catalog.replace(read_database_listings(listings_folder, servers))
    return catalog


def write_orphan_manifest(
    catalog: DataFrame, servers: DataFrame, files: DataFrame, folder: str
) -> Table:
    """Write the manifest of deletable orphaned dumps, without exporting or deleting anything."""
    orphans = BackupTables(servers.sparkSession, folder).orphans
    orphans.replace(
        orphan_dumps(dump_files(files, servers), classify_databases(catalog, servers))
    )
    return orphans


def _back_up(
    tables: BackupTables,
    catalog: DataFrame,
    servers: DataFrame,
    dumps: DataFrame | None,
    export_fn: Callable[[DataFrame], DataFrame],
) -> BackupTables:
    spark = servers.sparkSession
    databases = materialize(classify_databases(catalog, servers), "databases")
    orphans = (
        empty_dataframe(spark, ORPHANS_SCHEMA)
        if dumps is None
        else orphan_dumps(dumps, databases)
    )
    outcomes, *_ = run_concurrently(
        spark,
        lambda: export_fn(user_databases(databases)),
        lambda: tables.orphans.replace(orphans),
        lambda: tables.skipped.replace(databases.filter("is_system")),
    )
    tables.totals.replace(
        backup_summary(outcomes, tables.orphans.read(), databases, servers)
    )
    return tables


def run_backup(
    catalog: DataFrame,
    servers: DataFrame,
    rows: DataFrame,
    files: DataFrame,
    folder: str,
    run: int,
) -> BackupTables:
    """Export every user database, list orphaned dumps and write the totals per server.

    A failed export does not block the others. Call `servers_in_trouble` on the result to check for
    failures.
    """
    tables = BackupTables(servers.sparkSession, folder)
    export_fn = partial(tables.exports.export, rows=rows, run=run)
    return _back_up(tables, catalog, servers, dump_files(files, servers), export_fn)


def run_table_backup(
    source: DatabaseSource, folder: str, run: int, dumps: DataFrame | None = None
) -> BackupTables:
    """Back up like `run_backup`, including table schemas and routines.

    Orphans are detected only among the given `dumps`.
    """
    tables = BackupTables(source.servers.sparkSession, folder)

    def export_fn(_: DataFrame) -> DataFrame:
        return tables.exports.export_tables(source, run)

    return _back_up(tables, source.catalog, source.servers, dumps, export_fn)
