"""Queries for database exports, dump files and site backup retention."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetwarden.operators.backups import databases, exports, recovery, retention
from fleetwarden.operators.backups.databases import DATABASE_KEY
from fleetwarden.operators.backups.retention import RetentionPolicy
from fleetwarden.plans.backup import run_backup, run_table_backup, write_orphan_manifest
from fleetwarden.plans.exports import ExportStore
from fleetwarden.plans.retention import run_retention
from fleetwarden.sources.fleet import DEFAULT_AS_OF, Fleet
from fleetwarden.sources.jdbc import DatabaseSource
from fleetwarden.sources.scratch import scratch_folder


def _load_classified_databases(fleet: Fleet) -> DataFrame:
    return databases.classify_databases(fleet["db_catalog"], fleet["fleet_servers"])


def _load_dumps(fleet: Fleet) -> DataFrame:
    return databases.dump_files(fleet["file_entries"], fleet["fleet_servers"])


def database_backup_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly backup job and return the totals and status per server."""
    fleet = Fleet(spark, data_dir)
    output_dir = scratch_folder(spark, "backup")
    sources = [
        fleet[name]
        for name in ("db_catalog", "fleet_servers", "db_rows", "file_entries")
    ]
    return run_backup(*sources, output_dir, run=1).totals.read()


def backup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nightly backup totals as a dry run, without writing any output."""
    fleet = Fleet(spark, data_dir)
    classified = _load_classified_databases(fleet)
    outcomes = exports.expected_outcomes(
        databases.user_databases(classified), fleet["db_rows"]
    )
    orphans = databases.orphan_dumps(_load_dumps(fleet), classified)
    return databases.backup_summary(
        outcomes, orphans, classified, fleet["fleet_servers"]
    )


def user_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the databases to back up, excluding the system schemas of each server's platform."""
    return databases.user_databases(_load_classified_databases(Fleet(spark, data_dir)))


def export_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user database and return its outcome, computed from the written data."""
    store = ExportStore(spark, scratch_folder(spark, "exports"))
    return store.export(
        user_databases(spark, data_dir), Fleet(spark, data_dir)["db_rows"], run=1
    )


def export_restore_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate exports by reconciling each table's restored rows against the source."""
    rows = Fleet(spark, data_dir)["db_rows"]
    store = ExportStore(spark, scratch_folder(spark, "exports"))
    outcomes = store.export(user_databases(spark, data_dir), rows, run=1)
    source_rows = exports.filter_by_databases(
        rows, outcomes.filter("ok").select(*DATABASE_KEY)
    )
    return exports.compare_restore(source_rows, store.restore_all())


def exported_addresses(
    spark: SparkSession, data_dir: str, member: str = "mail"
) -> DataFrame:
    """Find published tables containing email addresses, reading only the `member` column."""
    store = ExportStore(spark, scratch_folder(spark, "exports"))
    store.export(
        user_databases(spark, data_dir), Fleet(spark, data_dir)["db_rows"], run=1
    )
    return exports.email_address_counts(store.member_everywhere(member))


def live_database_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all tables and return their schemas and row, value, invalid value and routine counts.

    Use `fleetwarden.sources.jdbc.fetch_databases` to run the same export against live servers.
    """
    source = DatabaseSource.of(Fleet(spark, data_dir))
    output_dir = scratch_folder(spark, "backup")
    return (
        run_table_backup(source, output_dir, run=1)
        .exports.contents(run=1)
        .drop("error")
    )


def orphan_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deletion manifest of dump files whose database no longer exists."""
    fleet = Fleet(spark, data_dir)
    output_dir = scratch_folder(spark, "orphans")
    sources = [fleet[name] for name in ("db_catalog", "fleet_servers", "file_entries")]
    return write_orphan_manifest(*sources, output_dir).read()


def dump_coverage(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Check whether each user database has a usable dump from the previous night."""
    fleet = Fleet(spark, data_dir)
    return databases.dump_coverage(
        _load_dumps(fleet), _load_classified_databases(fleet), as_of
    )


def site_recovery_readiness(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Check whether each site has both a file backup and a recent database dump."""
    fleet = Fleet(spark, data_dir)
    sources = [fleet[name] for name in ("file_entries", "fleet_servers", "db_catalog")]
    return recovery.site_recovery_readiness(*sources, as_of)


def backup_retention_run(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the retention job on a stored copy of the inventory and return each server's outcome."""
    fleet = Fleet(spark, data_dir)
    output_dir = scratch_folder(spark, "retention")
    outcomes = run_retention(
        fleet.inventory(), fleet["fleet_servers"], output_dir, RetentionPolicy(as_of)
    )
    return outcomes.drop("n_unread", "first_unread")


def retention_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each server's retention outcome as a dry run, without writing any output."""
    fleet = Fleet(spark, data_dir)
    files = fleet["file_entries"]
    servers = fleet["fleet_servers"]
    return retention.retention_summary(files, servers, RetentionPolicy(as_of))


def expired_backups(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the site backup files that are more than 365 whole days old."""
    return retention.expired_backups(
        Fleet(spark, data_dir)["file_entries"], RetentionPolicy(as_of)
    )


def retention_what_if(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Simulate the space freed and backup coverage lost with 30, 90, 180 and 365-day retention."""
    return retention.simulate_retention(
        Fleet(spark, data_dir)["file_entries"], RetentionPolicy(as_of)
    )


def stalled_site_backups(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report whether each vhost's backups follow their usual cadence and when the latest expires."""
    return retention.stalled_site_backups(
        Fleet(spark, data_dir)["file_entries"], RetentionPolicy(as_of)
    )


def backup_growth_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate each vhost's backup growth rate and forecast the size of a backup in 90 days."""
    return retention.backup_growth_forecast(
        Fleet(spark, data_dir)["file_entries"], as_of
    )
