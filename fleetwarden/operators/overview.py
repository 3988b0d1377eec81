"""Summary views of disk usage and the combined results of all checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwarden.functions.http import url_host
from fleetwarden.functions.paths import (
    join_path,
    explode_ancestors,
    parent,
    relative_to,
)
from fleetwarden.functions.text import ascii_lower
from fleetwarden.operators.keyed import latest_per_key, lookup_join, join_totals
from fleetwarden.operators.monitor.polls import DISABLED, DOMAIN_KEY
from fleetwarden.operators.sweep.sites import is_file, with_vhosts_root
from fleetwarden.operators.sweep.verdicts import VERDICTS_BY_SEVERITY


def directory_usage(files: DataFrame) -> DataFrame:
    """Return each directory's recursive file count, total bytes and latest modification time.

    Files are pre-aggregated by parent, so only directory rows are exploded into their ancestors.
    """
    per_parent = (
        files.filter(is_file())
        .select("server", "path", "size_bytes", "mtime")
        .distinct()
        .groupBy("server", parent("path").alias("folder"))
        .agg(
            F.count("*").alias("n_files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("mtime").alias("newest_mtime"),
        )
    )
    return (
        explode_ancestors(per_parent, join_path("folder", ""), "dir")
        .filter(F.col("dir") != "")
        .groupBy("server", "dir")
        .agg(
            F.sum("n_files").alias("n_files"),
            F.coalesce(F.sum("total_bytes"), F.lit(0)).alias("total_bytes"),
            F.max("newest_mtime").alias("newest_mtime"),
        )
    )


def server_scorecard(
    servers: DataFrame,
    *,
    sites: DataFrame,
    audits: DataFrame,
    settings: DataFrame,
    coverage: DataFrame,
    expired: DataFrame,
    orphans: DataFrame,
) -> DataFrame:
    """Return one row per server summarizing the issues found by each check.

    `audits` holds each target's latest audit with its `server` and `passed`. The inputs are unioned
    and summed in a single aggregation instead of being joined one by one.
    """
    deletable = expired.select("server", "size_bytes").union(
        orphans.select("server", "size_bytes")
    )
    metrics = {
        "n_compromised": (sites.filter("compromised"), F.lit(1)),
        "n_failing_targets": (audits.filter(~F.col("passed")), F.lit(1)),
        "n_disabled": (settings.filter(F.col("status") == DISABLED), F.lit(1)),
        "n_unprotected_dbs": (coverage.filter(F.col("state") != "FRESH"), F.lit(1)),
        "reclaimable_bytes": (deletable, F.col("size_bytes")),
    }
    unioned = servers.select("server").limit(0)
    for name, (rows, value) in metrics.items():
        metric_rows = rows.select("server", value.alias(name))
        unioned = unioned.unionByName(metric_rows, allowMissingColumns=True)
    totals = unioned.groupBy("server").agg(
        *[F.sum(name).alias(name) for name in metrics]
    )
    return join_totals(servers.select("server"), totals)


def domain_overview(
    domains: DataFrame,
    servers: DataFrame,
    *,
    verdicts: DataFrame,
    compliance: DataFrame,
    settings: DataFrame,
) -> DataFrame:
    """Return each hosted domain's worst verdict, audit failures and setting (null if unchecked)."""
    severity_order = F.lit(VERDICTS_BY_SEVERITY)
    relative_path = relative_to(join_path("site_dir", ""), "vhosts_root")
    sweep_summary = (
        explode_ancestors(with_vhosts_root(verdicts, servers), relative_path, "domain")
        .groupBy(*DOMAIN_KEY)
        .agg(
            F.count("*").alias("n_sites"),
            F.max(F.array_position(severity_order, F.col("verdict")).cast("int")).alias(
                "gravity"
            ),
        )
    )
    audit_failures = (
        latest_per_key(compliance.filter("reachable"), ["target"], "scan_id")
        .groupBy(url_host("target").alias("host"))
        .agg(F.sum("n_fail").alias("n_fail"))
    )
    hosted_domains = (
        domains.select("server", F.col("name").alias("domain"))
        .distinct()
        .join(sweep_summary, DOMAIN_KEY, "left")
        .join(settings, DOMAIN_KEY, "left")
        .withColumn("host", ascii_lower("domain"))
    )
    return lookup_join(
        hosted_domains, audit_failures, ["host"], "left", spread_by=["server"]
    ).select(
        *DOMAIN_KEY,
        F.coalesce("n_sites", F.lit(0)).alias("n_sites"),
        F.get(severity_order, F.col("gravity") - 1).alias("verdict"),
        "n_fail",
        F.col("status").alias("setting"),
    )
