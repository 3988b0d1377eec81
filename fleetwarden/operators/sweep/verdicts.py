"""Aggregate clues into a verdict per site and an alert level per server."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.operators.keyed import join_totals
from fleetwarden.operators.sweep.clues import (
    COMPROMISE_INDICATORS,
    VERDICT_INDICATORS,
    find_clues,
)
from fleetwarden.operators.sweep.sites import SITE_KEY, with_vhosts_root
from fleetwarden.operators.sweep.threats import Threats

CLEAN = "CLEAN"
AFFECTED = "AFFECTED PLUGIN DETECTED"
BACKDOORED = "BACKDOOR PRESENT"
COMPROMISED = "ACTIVELY COMPROMISED"
VERDICTS_BY_SEVERITY = [CLEAN, AFFECTED, BACKDOORED, COMPROMISED]


def aggregate_clues(clues: DataFrame) -> DataFrame:
    """Aggregate indicators per folder, including folders not yet confirmed as sites.

    The flags and sets are monotonic and ignore duplicates, so this also works as a streaming
    aggregation. The sets contain only slugs on the threat list, which bounds the row size.
    """
    indicator = F.col("indicator")

    def collect_slugs(indicator_name: str) -> Column:
        return F.collect_set(F.when(indicator == indicator_name, F.col("slug")))

    return clues.groupBy(*SITE_KEY).agg(
        F.bool_or(indicator == "site").alias("is_site"),
        F.bool_or(indicator.isin(*COMPROMISE_INDICATORS)).alias("compromised"),
        collect_slugs("plugin").alias("plugins"),
        collect_slugs("module").alias("modules"),
        collect_slugs("class_file").alias("class_files"),
    )


def confirm_sites(folders: DataFrame, servers: DataFrame) -> DataFrame:
    """Filter to site folders, dropping modules and class files whose parent was not detected."""
    modules = F.array_intersect("plugins", "modules")
    return with_vhosts_root(folders.filter("is_site"), servers).select(
        *SITE_KEY,
        "compromised",
        "plugins",
        modules.alias("modules"),
        F.array_intersect(modules, "class_files").alias("class_files"),
    )


def site_states(
    files: DataFrame,
    servers: DataFrame,
    threats: Threats,
    indicators: tuple[str, ...] = VERDICT_INDICATORS,
) -> DataFrame:
    """Return each site with its affected plugins and modules, using one scan and one shuffle."""
    return confirm_sites(
        aggregate_clues(find_clues(files, threats, indicators)), servers
    )


def site_verdicts(states: DataFrame) -> DataFrame:
    """Return each site's plugin, backdoor and compromise flags and its most severe verdict."""
    has_plugin = F.size("plugins") > 0
    has_backdoor = F.size("modules") > 0
    verdict = (
        F.when(F.col("compromised"), COMPROMISED)
        .when(has_backdoor, BACKDOORED)
        .when(has_plugin, AFFECTED)
        .otherwise(CLEAN)
    )
    return states.select(
        *SITE_KEY,
        has_plugin.alias("has_plugin"),
        has_backdoor.alias("has_backdoor"),
        "compromised",
        verdict.alias("verdict"),
    )


def infection_summary(verdicts: DataFrame, servers: DataFrame) -> DataFrame:
    """Return site counts and an alert level per server. A site can count in several categories."""
    totals = verdicts.groupBy("server").agg(
        F.count("*").alias("n_sites"),
        F.count_if("has_plugin").alias("n_with_plugin"),
        F.count_if("has_backdoor").alias("n_with_backdoor"),
        F.count_if("compromised").alias("n_compromised"),
    )
    level = (
        F.when(F.col("n_compromised") > 0, "CRITICAL")
        .when(F.col("n_with_backdoor") > 0, "WARNING")
        .when(F.col("n_with_plugin") > 0, "INFO")
        .when(F.col("n_sites") == 0, "NO_SITES")
        .otherwise("CLEAN")
    )
    return join_totals(servers.select("server"), totals).withColumn("level", level)
