"""Retention reporting for site backups. No files are modified or deleted."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.functions import ColumnOrName
from fleetwarden.functions.text import first_match
from fleetwarden.functions.times import (
    DAY,
    timestamp_literal,
    to_microseconds,
    time_bucket,
    whole_units_between,
)
from fleetwarden.operators.keyed import join_totals

VHOSTS_ROOT = "/var/www/vhosts"
BACKUP_FOLDER = "wordpress-backups"


@dataclass(frozen=True)
class RetentionPolicy:
    """A backup under `root` expires once it is more than `days` whole days old at `as_of`."""

    as_of: datetime
    days: int = 365
    root: str = VHOSTS_ROOT

    def __post_init__(self):
        if type(self.days) is not int or self.days < 0:
            raise ValueError(f"days must be a non-negative integer, not {self.days!r}")

    def cutoff(self) -> Column:
        """Return the latest expired mtime as a constant, which allows predicate pushdown."""
        now = F.unix_micros(timestamp_literal(self.as_of))
        return F.timestamp_micros(now - (self.days + 1) * to_microseconds(DAY))


def _vhost_prefix_pattern(root: str) -> str:
    return rf"\A{re.escape(root)}/([^/.][^/]*)/"


def extract_vhost(path: ColumnOrName, root: str = VHOSTS_ROOT) -> Column:
    """Extract the vhost folder name from a path; null for hidden vhosts and paths outside a vhost."""
    return first_match(path, _vhost_prefix_pattern(root))


def in_backup_folder(root: str = VHOSTS_ROOT) -> Column:
    """Return a predicate matching inventory entries at or under a vhost's backup folder."""
    path = F.col("path")
    return (
        path.startswith(root)
        & path.contains("/" + BACKUP_FOLDER)
        & path.rlike(rf"{_vhost_prefix_pattern(root)}{BACKUP_FOLDER}(?:/|\z)")
    )


def _is_backup_file(root: str) -> Column:
    return (F.col("kind") == "file") & F.col("path").rlike(
        f"{_vhost_prefix_pattern(root)}{BACKUP_FOLDER}/"
    )


def _total_bytes(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("size_bytes"))), F.lit(0))


def _has_expired(policy: RetentionPolicy) -> Column:
    return F.coalesce(F.col("mtime") <= policy.cutoff(), F.lit(False))


def backup_files(files: DataFrame, root: str = VHOSTS_ROOT) -> DataFrame:
    """Return the distinct files at any depth under each vhost's backup folder."""
    return (
        files.filter(in_backup_folder(root) & _is_backup_file(root))
        .select("server", "path", "size_bytes", "mtime")
        .distinct()
        .select(
            "server",
            "path",
            extract_vhost("path", root).alias("vhost"),
            "size_bytes",
            "mtime",
        )
    )


def expired_backups(files: DataFrame, policy: RetentionPolicy) -> DataFrame:
    """Return expired backup files with their age. Files with a null mtime never expire."""
    return (
        backup_files(files, policy.root)
        .filter(F.col("mtime") <= policy.cutoff())
        .withColumn(
            "age_days",
            whole_units_between("mtime", timestamp_literal(policy.as_of), DAY),
        )
    )


def retention_outcomes(entries: DataFrame, servers: DataFrame, root: str) -> DataFrame:
    """Compute per-server totals and outcomes from distinct backup entries with an `expired` flag."""
    is_expired = F.col("expired")
    totals = entries.groupBy("server").agg(
        F.count_if(is_expired).alias("n_expired"),
        _total_bytes(is_expired).alias("freed_bytes"),
        F.count_if(_is_backup_file(root) & ~is_expired).alias("n_kept"),
        F.count("*").alias("n_entries"),
    )
    outcome = (
        F.when(F.col("n_expired") > 0, "EXPIRED")
        .when(F.col("n_entries") == 0, "NO_BACKUP_DIRS")
        .otherwise("NOTHING_EXPIRED")
    )
    server_totals = join_totals(servers.select("server"), totals)
    return server_totals.withColumn("outcome", outcome).drop("n_entries")


def retention_summary(
    files: DataFrame, servers: DataFrame, policy: RetentionPolicy
) -> DataFrame:
    """Summarize what applying the retention policy would delete and retain on each server."""
    entries = (
        files.filter(in_backup_folder(policy.root))
        .select("server", "path", "kind", "size_bytes", "mtime")
        .distinct()
        .withColumn("expired", _is_backup_file(policy.root) & _has_expired(policy))
    )
    return retention_outcomes(entries, servers, policy.root)


def simulate_retention(
    files: DataFrame,
    policy: RetentionPolicy,
    periods: Sequence[int] = (30, 90, 180, 365),
) -> DataFrame:
    """Compute bytes freed and vhosts left without backups, per server and retention period in days.

    All periods are evaluated in one aggregation to avoid rescanning or duplicating the file rows.
    """

    def aggregate_period(days: int) -> Column:
        is_expired = _has_expired(replace(policy, days=days))
        return F.struct(
            F.lit(days).alias("days"),
            F.count_if(is_expired).alias("n_expired"),
            _total_bytes(is_expired).alias("freed_bytes"),
            _total_bytes(~is_expired).alias("kept_bytes"),
            F.bool_and(is_expired).alias("emptied"),
        )

    return (
        backup_files(files, policy.root)
        .groupBy("server", "vhost")
        .agg(F.array(*map(aggregate_period, sorted(set(periods)))).alias("effects"))
        .select("server", F.inline("effects"))
        .groupBy("server", "days")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_expired", "freed_bytes", "kept_bytes")
            ],
            F.count_if("emptied").alias("n_vhosts_emptied"),
        )
    )


def stalled_site_backups(files: DataFrame, policy: RetentionPolicy) -> DataFrame:
    """Classify each vhost with a backup folder based on its usual backup interval.

    Empty and future-dated files are ignored. `usual_days` is the lower median of the gaps between
    distinct UTC backup dates and requires at least three dates. A vhost is STALLED if its last
    backup date is more than twice that old. The collected set is bounded at one entry per day.
    """
    now = timestamp_literal(policy.as_of)
    mtime = F.col("mtime")
    is_backup = (
        _is_backup_file(policy.root) & (F.col("size_bytes") > 0) & (mtime <= now)
    )
    backup_time = F.when(is_backup, mtime)
    vhosts = (
        files.filter(in_backup_folder(policy.root))
        .groupBy("server", extract_vhost("path", policy.root).alias("vhost"))
        .agg(
            F.sort_array(F.collect_set(time_bucket(backup_time, DAY))).alias("days"),
            F.max(backup_time).alias("last_backup"),
        )
    )
    n_days = F.size("days")
    last_backup = F.col("last_backup")
    usual_days = F.col("usual_days")
    gaps = F.transform(
        F.slice("days", 2, n_days), lambda day, index: day - F.get("days", index)
    )
    median_gap = F.when(
        n_days >= 3, F.get(F.sort_array(gaps), F.shiftright(n_days, 1) - 1)
    )
    state = (
        F.when(last_backup.isNull(), "NONE")
        .when(usual_days.isNull(), "UNKNOWN")
        .when(
            time_bucket(now, DAY) - time_bucket(last_backup, DAY) > 2 * usual_days,
            "STALLED",
        )
        .otherwise("RUNNING")
    )
    expires_at = F.timestamp_micros(
        F.unix_micros(last_backup) + (policy.days + 1) * to_microseconds(DAY)
    )
    return vhosts.withColumn("usual_days", median_gap).select(
        "server",
        "vhost",
        n_days.cast("long").alias("n_days"),
        usual_days,
        last_backup,
        expires_at.alias("expires_at"),
        state.alias("state"),
    )


def backup_growth_forecast(
    files: DataFrame, as_of: datetime, days_ahead: int = 90, root: str = VHOSTS_ROOT
) -> DataFrame:
    """Forecast archive size by linear regression for vhosts with at least three distinct mtimes."""
    is_archive = F.col("path").endswith(".tar.gz") | F.col("path").endswith(".zip")
    day_offset = (
        F.unix_micros("mtime") - F.unix_micros(timestamp_literal(as_of))
    ) / to_microseconds(DAY)
    regressions = (
        backup_files(files, root)
        .filter(
            is_archive
            & (F.col("size_bytes") > 0)
            & (F.col("mtime") <= timestamp_literal(as_of))
        )
        .groupBy("server", "vhost")
        .agg(
            F.count("*").alias("n_backups"),
            F.count_distinct("mtime").alias("n_times"),
            F.regr_slope("size_bytes", day_offset).alias("bytes_per_day"),
            F.regr_intercept("size_bytes", day_offset).alias("bytes_now"),
        )
    )
    forecast = F.col("bytes_now") + F.col("bytes_per_day") * days_ahead
    return regressions.filter(F.col("n_times") >= 3).select(
        "server",
        "vhost",
        "n_backups",
        "bytes_per_day",
        forecast.alias("forecast_bytes"),
    )
