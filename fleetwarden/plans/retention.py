"""Weekly retention job for site backups.

The job writes a deletion manifest for the servers to apply and keeps a stored copy of the
inventory in sync with it. It does not delete any files itself.
"""

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwarden.functions.times import format_path_timestamp
from fleetwarden.operators.backups.retention import (
    BACKUP_FOLDER,
    RetentionPolicy,
    expired_backups,
    in_backup_folder,
    retention_outcomes,
)
from fleetwarden.operators.coverage import unread_backups
from fleetwarden.operators.sweep.sites import ENTRY_KEY
from fleetwarden.sources.store import Table
from fleetwarden.tasks import run_concurrently

LISTING_SCHEMA = (
    "server string, path string, kind string, size_bytes bigint, mtime timestamp"
)
MANIFEST_SCHEMA = (
    "server string, path string, vhost string, size_bytes bigint, mtime timestamp, "
    "age_days bigint, run string"
)
UNREAD_SCHEMA = "server string, path string, error string, run string"

_BACKUPS, _OTHER = "backups", "other"


def _path_contains_backup_folder() -> Column:
    return F.col("path").contains("/" + BACKUP_FOLDER)


class RetentionTables:
    """Retention job tables: the inventory, plus each run's manifest and unreadable backups."""

    def __init__(self, spark: SparkSession, output: str):
        # Backups get their own partition so that cleanup reads and rewrites only those rows.
        partition_expr = F.when(_path_contains_backup_folder(), _BACKUPS).otherwise(
            _OTHER
        )
        self.inventory = Table(
            spark, f"{output}/listing", LISTING_SCHEMA, partition_by=partition_expr
        )
        self.manifests = Table(
            spark, f"{output}/expired_backups", MANIFEST_SCHEMA, partition_by="run"
        )
        self.unread = Table(
            spark, f"{output}/unread_backups", UNREAD_SCHEMA, partition_by="run"
        )


def _resolve_edition(backups: DataFrame, stored_edition: str) -> str:
    """Return the stored edition name if the checksum of `backups` matches, else the next one."""
    hash_sum = F.sum(F.xxhash64(*backups.columns).cast("decimal(38, 0)"))
    checksum = f"{int(backups.select(hash_sum).first()[0] or 0) % (1 << 64):x}"
    _, version, stored_checksum = (stored_edition or "edition-0-").split("-")
    return f"edition-{int(version) + (checksum != stored_checksum)}-{checksum}"


def run_retention(
    files: DataFrame,
    servers: DataFrame,
    output: str,
    policy: RetentionPolicy,
    dry_run: bool = False,
) -> DataFrame:
    """Write the manifest of expired backups, apply it unless `dry_run`, and return the outcomes.

    If the input backups have changed since they were last stored, an applied run stores a new
    inventory snapshot, excluding file contents. All runs use that snapshot until the input changes
    again, so files removed by an earlier run are not listed twice. Rerunning with the same backups
    and policy (`as_of`, `days` and `root`) reports the same manifest.

    Unreadable backups may have expired undetected. They are recorded in the `unread` table, and
    each outcome includes their count (`n_unread`) and first path (`first_unread`).
    """
    spark = servers.sparkSession
    tables = RetentionTables(spark, output)
    entries = files.select(*tables.inventory.schema.names)
    backups = entries.filter(_path_contains_backup_folder())
    stored_edition = tables.inventory.last_note()
    edition = _resolve_edition(backups, stored_edition)
    if edition != stored_edition and not dry_run:
        tables.inventory.replace(entries, partitions=[_BACKUPS, _OTHER], note=edition)
    if edition == stored_edition or not dry_run:
        backups = tables.inventory.read([_BACKUPS])

    policy_id = f"{format_path_timestamp(policy.as_of)}-{policy.days}d-{zlib.crc32(policy.root.encode()):x}"
    run = f"{policy_id}-{'dry' if dry_run else 'applied'}-{edition}"
    expired = expired_backups(backups, policy).withColumn("run", F.lit(run))

    def write_unreadable() -> None:
        unreadable = unread_backups(files, policy.root).withColumn("run", F.lit(run))
        tables.unread.write_once(run, unreadable)

    run_concurrently(
        spark, lambda: tables.manifests.write_once(run, expired), write_unreadable
    )
    manifest = tables.manifests.read([run])
    retained = backups.distinct().join(manifest, ENTRY_KEY, "left_anti")
    if not dry_run:
        tables.inventory.replace(retained, partitions=[_BACKUPS], note=edition)
        retained = tables.inventory.read([_BACKUPS])

    retained_entries = retained.filter(in_backup_folder(policy.root)).withColumn(
        "expired", F.lit(False)
    )
    expired_entries = manifest.withColumn("expired", F.lit(True))
    entries = retained_entries.unionByName(expired_entries, allowMissingColumns=True)
    unreadable_summary = (
        tables.unread.read([run])
        .groupBy("server")
        .agg(F.count("*").alias("n_unread"), F.min("path").alias("first_unread"))
    )
    outcomes = retention_outcomes(entries, servers, policy.root)
    return outcomes.join(unreadable_summary, "server", "left").fillna(0, ["n_unread"])
