"""Select the databases to back up and reconcile them with the dump files on each server.

Name matching is ASCII case-insensitive on Windows servers and exact on all others.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.functions.paths import base_name, parent
from fleetwarden.functions.text import ascii_lower
from fleetwarden.functions.times import DAY, timestamp_literal
from fleetwarden.operators.keyed import MANY_SALTS, lookup_join, join_totals

DATABASE_KEY = ["server", "db_name"]

# System schemas are matched by full name on Windows and by regex on other platforms.
WINDOWS_SYSTEM_NAMES = [
    "information_schema",
    "performance_schema",
    "phpmyadmin",
    "mysql",
    "sys",
]
SYSTEM_NAME_PATTERN = (
    r"\ADatabase|information_schema|performance_schema|phpmyadmin|\Amysql\z|\Asys\z"
)
# Windows servers store their database listing in the dump directory under this name.
WINDOWS_LISTING = "db_list"


def _is_windows() -> Column:
    return F.col("platform") == "windows"


def _normalized_db_name() -> Column:
    return F.when(_is_windows(), ascii_lower("db_name")).otherwise(F.col("db_name"))


def classify_databases(catalog: DataFrame, servers: DataFrame) -> DataFrame:
    """Return the distinct named databases on known servers, with `platform` and `is_system`."""
    named_databases = (
        catalog.filter(F.col("db_name") != "").select(*DATABASE_KEY).distinct()
    )
    platforms = servers.select("server", "platform")
    is_system = F.when(
        _is_windows(), _normalized_db_name().isin(WINDOWS_SYSTEM_NAMES)
    ).otherwise(F.col("db_name").rlike(SYSTEM_NAME_PATTERN))
    joined = lookup_join(
        named_databases, platforms, ["server"], spread_by=["db_name"], salts=MANY_SALTS
    )
    return joined.withColumn("is_system", is_system)


def user_databases(databases: DataFrame) -> DataFrame:
    """Filter classified databases to the non-system ones, which need to be backed up."""
    return databases.filter(~F.col("is_system")).select(*DATABASE_KEY, "platform")


def _databases_to_retain(databases: DataFrame) -> DataFrame:
    """Return databases whose dumps are retained. A server with none counts as having no listing."""
    return databases.filter(_is_windows() | ~F.col("is_system"))


def dump_files(files: DataFrame, servers: DataFrame) -> DataFrame:
    """Return the `.sql` files directly in each server's dump directory, with their `db_name`."""
    file_name = base_name("path")
    candidates = (
        files.filter((F.col("kind") == "file") & file_name.rlike(r"(?i)\.sql\z"))
        .select("server", "path", "size_bytes", "mtime")
        .distinct()
        .withColumn("dump_dir", parent("path"))
    )
    join_keys = ["server", "dump_dir"]
    dump_dirs = servers.select(*join_keys, "platform")
    return (
        lookup_join(
            candidates, dump_dirs, join_keys, spread_by=["path"], salts=MANY_SALTS
        )
        .filter(_is_windows() | file_name.endswith(".sql"))
        .withColumn("db_name", F.left(file_name, F.length(file_name) - len(".sql")))
        .withColumn("name_key", _normalized_db_name())
    )


def orphan_dumps(dumps: DataFrame, databases: DataFrame) -> DataFrame:
    """Return the dumps whose database no longer exists.

    Servers without a usable listing are excluded, because a failed listing must never be
    interpreted as "all databases were dropped".
    """
    retained_keys = _databases_to_retain(databases).select(
        "server", _normalized_db_name().alias("name_key")
    )
    is_exempt = F.when(_is_windows(), F.col("name_key") == WINDOWS_LISTING).otherwise(
        base_name("path").startswith(".")
    )
    unmatched = dumps.filter(~is_exempt).join(
        retained_keys, ["server", "name_key"], "left_anti"
    )
    listed_servers = retained_keys.select("server").distinct()
    orphans = lookup_join(
        unmatched, listed_servers, ["server"], spread_by=["path"], salts=MANY_SALTS
    )
    return orphans.select("server", "path", "db_name", "size_bytes")


def dump_coverage(
    dumps: DataFrame, databases: DataFrame, as_of: datetime, max_age: timedelta = DAY
) -> DataFrame:
    """Return each user database's dump and its state: MISSING, UNKNOWN, EMPTY, STALE or FRESH."""
    deduplicated_dumps = dumps.groupBy("server", "name_key").agg(
        F.min(F.struct("path", "size_bytes", "mtime")).alias("dump")
    )
    state = (
        F.when(F.col("path").isNull(), "MISSING")
        .when(F.col("size_bytes").isNull() | F.col("mtime").isNull(), "UNKNOWN")
        .when(F.col("size_bytes") == 0, "EMPTY")
        .when(F.col("mtime") < timestamp_literal(as_of - max_age), "STALE")
        .otherwise("FRESH")
    )
    return (
        user_databases(databases)
        .withColumn("name_key", _normalized_db_name())
        .join(deduplicated_dumps, ["server", "name_key"], "left")
        .select(*DATABASE_KEY, "dump.*")
        .withColumn("state", state)
    )


def backup_summary(
    outcomes: DataFrame, orphans: DataFrame, databases: DataFrame, servers: DataFrame
) -> DataFrame:
    """Summarize a backup run per server, with totals and a status of NO_LISTING, FAILED or OK."""
    export_totals = outcomes.groupBy("server").agg(
        F.count("*").alias("n_databases"),
        F.count_if("ok").alias("n_ok"),
        F.count_if(~F.col("ok")).alias("n_failed"),
        F.sum("n_rows").alias("n_rows"),
    )
    orphan_counts = orphans.groupBy("server").agg(F.count("*").alias("n_orphans"))
    listed_counts = (
        _databases_to_retain(databases)
        .groupBy("server")
        .agg(F.count("*").alias("n_listed"))
    )
    status = (
        F.when(F.col("n_listed") == 0, "NO_LISTING")
        .when(F.col("n_failed") > 0, "FAILED")
        .otherwise("OK")
    )
    totals = join_totals(
        servers.select("server"), export_totals, orphan_counts, listed_counts
    )
    return totals.withColumn("status", status).drop("n_listed")
