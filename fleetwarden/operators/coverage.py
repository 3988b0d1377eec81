"""Report unreadable inventory entries so they are not assumed to be clean or unexpired."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.functions.paths import (
    join_path,
    explode_ancestors,
    parent,
    relative_to,
)
from fleetwarden.functions.text import translate_terms
from fleetwarden.operators.backups.retention import VHOSTS_ROOT, in_backup_folder
from fleetwarden.operators.keyed import MANY_SALTS, lookup_join, join_totals
from fleetwarden.operators.sweep.sites import (
    ENTRY_KEY,
    discover_sites,
    is_file,
    is_php_file,
)
from fleetwarden.sources.scratch import materialize

# Reason codes for unread entries, mapped to human-readable descriptions.
UNREAD_REASONS = {
    "FOLDER": "the folder could not be listed",
    "CONTENT": "the file's text could not be read",
    "METADATA": "the file's size or time could not be read",
}

_COUNT_COLUMNS = ["n_entries", "n_unread", "n_unread_backups"]


def unread_reason() -> Column:
    """Return the first matching `UNREAD_REASONS` code for an inventory entry; null if it was read."""
    is_size_missing = F.col("size_bytes").isNull()
    is_mtime_missing = F.col("mtime").isNull()
    return (
        F.when((F.col("kind") == "dir") & is_size_missing & is_mtime_missing, "FOLDER")
        .when(is_php_file() & F.col("content").isNull(), "CONTENT")
        .when(is_file() & (is_size_missing | is_mtime_missing), "METADATA")
    )


def describe_unread_reason(files: DataFrame) -> Column:
    """Describe why an entry is unread, appending the listing's `error` if it recorded one."""
    description = translate_terms(unread_reason(), UNREAD_REASONS)
    if "error" not in files.columns:
        return description
    return F.concat(
        description, F.coalesce(F.concat(F.lit(" ("), "error", F.lit(")")), F.lit(""))
    )


def unread_backups(files: DataFrame, root: str = VHOSTS_ROOT) -> DataFrame:
    """Return the distinct unread entries at or under the backup folders, each with its `error`.

    The `content` column is scanned only if a backup folder contains a PHP file.
    """
    backups = files.filter(in_backup_folder(root))
    if backups.filter(is_php_file()).isEmpty():
        backups = backups.withColumn("content", F.lit(""))
    entry_errors = backups.select(
        *ENTRY_KEY, describe_unread_reason(files).alias("error")
    )
    return entry_errors.filter(F.col("error").isNotNull()).distinct()


def _sum_counts(rows: DataFrame, *group_columns: Column | str) -> DataFrame:
    return rows.groupBy(*group_columns).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def _entries_with_counts(files: DataFrame, servers: DataFrame) -> DataFrame:
    """Return the distinct entries on known servers, with a 0/1 indicator for each count column."""
    is_unread = F.col("reason").isNotNull()
    classified = files.select(
        *ENTRY_KEY,
        "kind",
        unread_reason().alias("reason"),
        describe_unread_reason(files).alias("error")
    )
    roots = servers.select("server", "vhosts_root")
    entries = lookup_join(
        classified.distinct(), roots, ["server"], spread_by=["path"], salts=MANY_SALTS
    )
    flags = F.lit(True), is_unread, is_unread & in_backup_folder()
    counts = {name: flag.cast("long") for name, flag in zip(_COUNT_COLUMNS, flags)}
    return materialize(entries.withColumns(counts), "judged-entries")


def read_coverage(files: DataFrame, servers: DataFrame) -> DataFrame:
    """Roll up unread counts at or under each unread entry, site, vhost and server.

    Only entry-level rows have a `reason` and an `error`. A server is `complete` only if its vhosts
    root is also listed. Counts are pre-aggregated per folder before exploding to ancestor paths.
    """
    entries = _entries_with_counts(files, servers)
    path = F.col("path")
    root = F.col("vhosts_root")

    folder_counts = _sum_counts(
        entries.filter(path.contains("/")), "server", parent(path).alias("folder")
    )
    descendant_counts = _sum_counts(
        explode_ancestors(folder_counts, join_path("folder", ""), "path"), *ENTRY_KEY
    )
    unread = entries.filter("n_unread > 0").selectExpr(
        *ENTRY_KEY, "'entry' as level", "reason", "error"
    )
    sites = discover_sites(entries, servers).selectExpr(
        "server", "site_dir path", "'site' level"
    )
    report_paths = unread.unionByName(sites, allowMissingColumns=True)
    subtree_counts = entries.select(*descendant_counts.columns).union(descendant_counts)
    path_counts = _sum_counts(
        report_paths.join(subtree_counts, ENTRY_KEY), *report_paths.columns
    )

    vhost_name = F.substring_index(relative_to(path, root), "/", 1)
    vhost_entries = entries.filter(
        path.startswith(join_path(root, "")) & (vhost_name != "")
    )
    vhost_counts = _sum_counts(
        vhost_entries, "server", F.concat(join_path(root, ""), vhost_name).alias("path")
    )

    is_root = (path == root) & (F.col("kind") == "dir")
    totals = entries.groupBy("server").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        F.count_if(is_root).alias("n_roots")
    )
    server_counts = join_totals(servers.select("server"), totals).withColumn(
        "path", F.lit("")
    )

    report = path_counts
    for level, rows in {"vhost": vhost_counts, "server": server_counts}.items():
        report = report.unionByName(rows.withColumn("level", F.lit(level)), True)
    is_complete = (F.col("n_unread") == 0) & ~F.col("n_roots").eqNullSafe(0)
    columns = ["server", "level", "path", "reason", *_COUNT_COLUMNS]
    return report.select(*columns, is_complete.alias("complete"), "error")
