"""Check whether each site's files and database can currently be restored from backups."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwarden.functions.paths import join_path
from fleetwarden.functions.times import timestamp_literal
from fleetwarden.operators.backups.databases import (
    DATABASE_KEY,
    classify_databases,
    dump_coverage,
    dump_files,
)
from fleetwarden.operators.backups.retention import backup_files, extract_vhost
from fleetwarden.operators.keyed import MANY_SALTS, lookup_join
from fleetwarden.operators.sweep.sites import SITE_KEY, defined_value, discover_sites
from fleetwarden.sources.scratch import materialize


def site_recovery_readiness(
    files: DataFrame, servers: DataFrame, catalog: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each site's configured database, dump state, latest backup time and recoverability.

    `db_state` is the state of the dump, or the reason no dump is expected: NO_NAME,
    SKIPPED (a system schema), NOT_LISTED, or NO_LISTING (the server has no database listing).
    """
    databases = materialize(classify_databases(catalog, servers), "databases")
    dump_states = dump_coverage(dump_files(files, servers), databases, as_of).select(
        *DATABASE_KEY, "state"
    )
    db_states = dump_states.union(
        databases.filter("is_system").select(*DATABASE_KEY, F.lit("SKIPPED"))
    )
    fallback_states = databases.select(
        "server", F.lit("NOT_LISTED").alias("otherwise")
    ).distinct()
    latest_backups = (
        backup_files(files)
        .filter(
            (F.col("size_bytes") > 0) & (F.col("mtime") <= timestamp_literal(as_of))
        )
        .groupBy("server", "vhost")
        .agg(F.max("mtime").alias("backup_mtime"))
    )
    sites = discover_sites(files, servers, db_name=defined_value("DB_NAME"))
    sites = sites.withColumn("vhost", extract_vhost(join_path("site_dir", "")))
    sites = lookup_join(sites, db_states, DATABASE_KEY, "left", spread_by=["site_dir"])
    sites = lookup_join(
        sites, latest_backups, ["server", "vhost"], "left", spread_by=["site_dir"]
    )
    sites = lookup_join(
        sites, fallback_states, ["server"], "left", spread_by=SITE_KEY, salts=MANY_SALTS
    )
    db_state = F.when(F.col("db_name").isNull(), "NO_NAME").otherwise(
        F.coalesce("state", "otherwise", F.lit("NO_LISTING"))
    )
    is_recoverable = (db_state == "FRESH") & F.col("backup_mtime").isNotNull()
    readiness = sites.withColumns({"db_state": db_state, "recoverable": is_recoverable})
    return readiness.select(
        *SITE_KEY, "db_name", "db_state", "backup_mtime", "recoverable"
    )
