"""Per-site outcome of each sweep check: found, absent, or inconclusive due to unreadable files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.operators.backups.retention import in_backup_folder
from fleetwarden.operators.keyed import MANY_SALTS, lookup_join, join_totals
from fleetwarden.operators.sweep.clues import CONFIG_INDICATORS, UNREAD_INDICATORS
from fleetwarden.operators.sweep.sites import ENTRY_KEY, SITE_KEY, filter_to_sites

FOUND = "FOUND"
ABSENT = "ABSENT"
UNREAD = "UNREAD"

# Checks run on every site, mapped to the indicators they detect and the totals column that counts
# the rules they searched for.
_CHECKS = {
    "plugins": (["plugin"], "n_slugs"),
    "dropper": (["dropper"], None),
    "config": (list(CONFIG_INDICATORS), None),
    "c2": (["c2_reference"], "n_c2_domains"),
}
_CONTENT_CHECKS = ("config", "c2")


def sweep_errors(clues: DataFrame, sites: DataFrame, servers: DataFrame) -> DataFrame:
    """Return the unreadable paths, from the clues whose indicator is in `UNREAD_INDICATORS`.

    Paths with `scope` "site" appear once per containing site and flag the checks they make
    inconclusive. Paths with `scope` "backup" are in a backup folder.
    """
    indicator = F.col("indicator")
    error = F.coalesce(F.max("detail"), F.lit("the configuration is not a file")).alias(
        "error"
    )
    flags = [
        F.bool_or(indicator == f"{n}_unread").alias(f"{n}_unread")
        for n in _CONTENT_CHECKS
    ]
    unread_paths = (
        clues.filter(indicator.isin(*UNREAD_INDICATORS))
        .groupBy(*SITE_KEY, "path")
        .agg(error, *flags)
    )
    backup_errors = clues.filter((indicator == "unread") & in_backup_folder())
    backup_errors = backup_errors.select(
        *ENTRY_KEY, F.col("detail").alias("error")
    ).distinct()
    known_servers = servers.select("server")
    backup_errors = lookup_join(
        backup_errors, known_servers, ["server"], spread_by=["path"], salts=MANY_SALTS
    )
    site_errors = filter_to_sites(unread_paths, sites, "path").withColumn(
        "scope", F.lit("site")
    )
    return site_errors.unionByName(
        backup_errors.withColumn("scope", F.lit("backup")), True
    )


def sweep_checklist(
    sites: DataFrame, evidence: DataFrame, errors: DataFrame, totals: DataFrame
) -> DataFrame:
    """Return four checks per site and one per affected plugin, each FOUND, UNREAD or ABSENT.

    `totals` has each server's `n_slugs` and `n_c2_domains`, the numbers of rules searched for.
    """
    indicator = F.col("indicator")

    def build_check_result(
        name: str, n_found: Column, n_unread: Column, n_searched: Column
    ) -> Column:
        outcome = (
            F.when(n_found > 0, FOUND).when(n_unread > 0, UNREAD).otherwise(ABSENT)
        )
        fields = {"check_name": F.lit(name), "outcome": outcome, "n_found": n_found}
        aliased = [value.alias(field) for field, value in fields.items()]
        return F.struct(*aliased, n_searched.cast("long").alias("n_searched"))

    found_counts = evidence.groupBy(*SITE_KEY).agg(
        *[
            F.count_if(indicator.isin(indicators)).alias(name)
            for name, (indicators, _) in _CHECKS.items()
        ]
    )
    unread_counts = errors.groupBy(*SITE_KEY).agg(
        *[
            F.count_if(f"{name}_unread").alias(f"{name}_unread")
            for name in _CONTENT_CHECKS
        ]
    )
    rule_counts = totals.select("server", "n_slugs", "n_c2_domains")
    counts = join_totals(sites.select(*SITE_KEY), found_counts, unread_counts)
    counts = lookup_join(
        counts, rule_counts, ["server"], spread_by=["site_dir"], salts=MANY_SALTS
    )
    results = [
        build_check_result(
            name,
            F.col(name),
            F.col(f"{name}_unread") if name in _CONTENT_CHECKS else F.lit(0),
            F.col(rule_count_col) if rule_count_col else F.lit(None),
        )
        for name, (_, rule_count_col) in _CHECKS.items()
    ]
    site_checks = counts.select(
        *SITE_KEY, F.lit("").alias("slug"), F.inline(F.array(*results))
    )

    module_result = build_check_result(
        "module", F.count_if(indicator == "module"), F.lit(0), F.lit(None)
    )
    plugins = evidence.filter(indicator.isin("plugin", "module")).groupBy(
        *SITE_KEY, "slug"
    )
    plugin_checks = plugins.agg(module_result.alias("line")).select(
        *SITE_KEY, "slug", "line.*"
    )
    columns = [*SITE_KEY, "check_name", "slug", "outcome", "n_found", "n_searched"]
    return site_checks.unionByName(plugin_checks).select(*columns)
