"""Build the evidence that supports site verdicts, for all indicators or by indicator type."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.functions.paths import parent
from fleetwarden.operators.bloom import bloom_predicate
from fleetwarden.operators.keyed import lookup_join
from fleetwarden.operators.sweep.clues import (
    ALL_INDICATORS,
    STRUCTURE_INDICATORS,
    config_indicator_conditions,
    find_clues,
)
from fleetwarden.operators.sweep.sites import (
    ENTRY_KEY,
    SITE_KEY,
    discover_sites,
    is_file,
    is_site_config,
)
from fleetwarden.operators.sweep.threats import (
    DROPPER_FILE,
    PLUGINS_DIR,
    Threats,
    rule_table,
)
from fleetwarden.operators.sweep.verdicts import (
    confirm_sites,
    aggregate_clues,
    site_states,
)
from fleetwarden.sources.scratch import materialize


def confirm_clues(clues: DataFrame, states: DataFrame) -> DataFrame:
    """Return distinct clues whose site, plugin and module exist, joined with the site state."""
    indicator = F.col("indicator")
    slug = F.col("slug")
    distinct_clues = clues.filter(indicator != "site").distinct()
    installed_slugs = F.when(indicator == "plugin", F.col("plugins")).otherwise(
        F.col("modules")
    )
    flagged_sites = states.filter(F.col("compromised") | (F.size("plugins") > 0))
    joined = lookup_join(distinct_clues, flagged_sites, SITE_KEY, spread_by=["path"])
    return joined.filter(slug.isNull() | F.array_contains(installed_slugs, slug))


def all_evidence(
    files: DataFrame,
    servers: DataFrame,
    threats: Threats,
    indicators: tuple[str, ...] = ALL_INDICATORS,
) -> DataFrame:
    """Return the confirmed clues for all sites, using a single scan of the inventory."""
    clues = materialize(find_clues(files, threats, indicators), "clues")
    return confirm_clues(clues, confirm_sites(aggregate_clues(clues), servers))


def flagged_configs(
    files: DataFrame, servers: DataFrame, threats: Threats, **extra_columns: Column
) -> DataFrame:
    """Return sites whose config file has indicators of compromise, listed in `indicators`."""
    indicator_names = F.concat_ws(
        " ",
        *[
            F.when(condition, name)
            for name, condition in config_indicator_conditions(threats).items()
        ],
    )
    if not threats.domain_index:
        sites = discover_sites(
            files.filter(is_file()),
            servers,
            indicators=indicator_names,
            **extra_columns,
        )
        return sites.filter(F.col("indicators") != "")
    c2_matches = materialize(
        find_clues(files, threats, ["config_c2"]).distinct(), "config-hits"
    )
    candidates = files.filter(
        is_site_config()
        & is_file()
        & (bloom_predicate(c2_matches, ENTRY_KEY) | (indicator_names != ""))
    )
    sites = discover_sites(
        candidates, servers, indicators=indicator_names, **extra_columns
    )
    merged_indicators = F.trim(F.concat_ws(" ", "indicator", "indicators"))
    joined = sites.join(c2_matches.select(*SITE_KEY, "indicator"), SITE_KEY, "left")
    return (
        joined.withColumn("indicators", merged_indicators)
        .filter("indicators != ''")
        .drop("indicator")
    )


def config_indicators(
    files: DataFrame, servers: DataFrame, threats: Threats
) -> DataFrame:
    """Return one row per site and indicator of compromise found in its config file."""
    flagged = flagged_configs(files, servers, threats)
    indicator = F.explode(F.split("indicators", " ")).alias("indicator")
    return flagged.select(*SITE_KEY, indicator).distinct()


def affected_plugins(states: DataFrame) -> DataFrame:
    """Return one row per site and installed plugin that is on the threat list."""
    plugin_dir = F.concat("site_dir", F.lit(f"/{PLUGINS_DIR}/"), "slug")
    return states.select(*SITE_KEY, F.explode("plugins").alias("slug")).withColumn(
        "plugin_dir", plugin_dir
    )


def backdoor_modules(states: DataFrame) -> DataFrame:
    """Flag whether each affected plugin contains the backdoor module and its main class file."""
    return states.withColumn("slug", F.explode("plugins")).select(
        *SITE_KEY,
        "slug",
        F.array_contains("modules", F.col("slug")).alias("has_module"),
        F.array_contains("class_files", F.col("slug")).alias("has_class_file"),
    )


def signature_matches(
    files: DataFrame, servers: DataFrame, threats: Threats
) -> DataFrame:
    """Return one row per PHP file and matching signature within installed backdoor modules.

    Uses the pattern index even for a few signatures, since there is no other scan to share.
    """
    threats = replace(
        threats, signatures=rule_table(files.sparkSession, threats.signatures)
    )
    states = site_states(files, servers, threats, STRUCTURE_INDICATORS).filter(
        F.size("modules") > 0
    )
    matches = confirm_clues(find_clues(files, threats, ["signature"]), states)
    return matches.select(*SITE_KEY, "slug", "path", F.col("detail").alias("signature"))


def dropper_files(files: DataFrame, servers: DataFrame, *columns: str) -> DataFrame:
    """Return dropper files directly under a site directory, with the given inventory columns."""
    droppers = files.filter(
        is_file() & F.col("path").endswith("/" + DROPPER_FILE)
    ).select("server", parent("path").alias("site_dir"), "path", *columns)
    return droppers.distinct().join(discover_sites(files, servers), SITE_KEY)


def c2_references(files: DataFrame, servers: DataFrame, threats: Threats) -> DataFrame:
    """Return non-plugin PHP files that reference a C2 domain, one row per enclosing site."""
    matches = (
        find_clues(files, threats, ["c2_reference"])
        .select(*SITE_KEY, "path")
        .distinct()
    )
    return lookup_join(
        matches, discover_sites(files, servers), SITE_KEY, spread_by=["path"]
    )
