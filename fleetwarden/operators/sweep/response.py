"""Incident response for sweep results: triage, patch status, restore points and remediation."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.functions.paths import base_name, join_path, parent
from fleetwarden.functions.text import (
    VERSION_NUMBER,
    contains_any,
    first_match,
    lines,
    version_at_least,
)
from fleetwarden.functions.times import timestamp_literal
from fleetwarden.operators.backups.retention import (
    RetentionPolicy,
    backup_files,
    extract_vhost,
)
from fleetwarden.operators.keyed import lookup_join, join_totals
from fleetwarden.operators.sweep.clues import CONFIG_INDICATORS
from fleetwarden.operators.sweep.evidence import affected_plugins, flagged_configs
from fleetwarden.operators.sweep.sites import (
    ENTRY_KEY,
    SITE_KEY,
    is_file,
    is_php_file,
    is_site_config,
)
from fleetwarden.operators.sweep.threats import (
    ATTACK_START,
    CONFIG_FILE,
    LOADER_CALL,
    LOADER_COMMENT,
    MODULE_DIR,
    PATCHED_VERSION,
    PLUGINS_DIR,
    SETTINGS_FILE,
    Threats,
    inline_rules,
)


def _latest_entry(*columns: str) -> Column:
    """Aggregate to a struct of `columns` from the latest entry by mtime, ties to smallest path."""
    return F.min_by(F.struct(*columns), F.struct(-F.unix_micros("mtime"), "path"))


def plugin_exposure(states: DataFrame, threat_list: DataFrame) -> DataFrame:
    """Compute install counts and the compromise rate for each plugin on the threat list."""
    per_server = (
        states.withColumn("slug", F.explode("plugins"))
        .groupBy("slug", "server")
        .agg(
            F.count("*").alias("n_sites"),
            F.count_if(F.array_contains("modules", F.col("slug"))).alias(
                "n_with_module"
            ),
            F.count_if("compromised").alias("n_compromised"),
        )
    )
    totals = per_server.groupBy("slug").agg(
        F.sum("n_sites").alias("n_sites"),
        F.count("*").alias("n_servers"),
        F.sum("n_with_module").alias("n_with_module"),
        F.sum("n_compromised").alias("n_compromised"),
    )
    slugs = threat_list.filter(F.col("kind") == "slug").select(
        F.col("pattern").alias("slug")
    )
    return join_totals(slugs.distinct(), totals).withColumn(
        "compromised_share", F.try_divide("n_compromised", "n_sites")
    )


def plugin_patch_status(states: DataFrame, files: DataFrame) -> DataFrame:
    """Check each affected plugin's main file for its version and for the backdoor loader."""
    path, folder = F.col("path"), parent("path")
    is_main_file = (
        is_php_file()
        & path.contains(f"/{PLUGINS_DIR}/")
        & (base_name(path) == F.concat(base_name(folder), F.lit(".php")))
    )
    main_files = files.filter(is_main_file).select(
        "server",
        folder.alias("plugin_dir"),
        first_match("content", rf"Version:[ \t]*+({VERSION_NUMBER})").alias("version"),
        contains_any("content", [LOADER_CALL, LOADER_COMMENT]).alias("has_loader"),
    )
    plugins = affected_plugins(states).join(
        main_files.distinct(), ["server", "plugin_dir"], "left"
    )
    is_patched = version_at_least("version", PATCHED_VERSION)
    return plugins.select(
        *SITE_KEY, "slug", "version", is_patched.alias("is_patched"), "has_loader"
    )


def config_triage(files: DataFrame, servers: DataFrame, threats: Threats) -> DataFrame:
    """Classify flagged config files as CONFIRMED, SIZE_ONLY or REVIEW.

    The payload is appended to the line that loads the settings file, so a marker or a C2 domain
    on that line confirms the infection.
    """
    markers = [LOADER_CALL, *inline_rules(threats.c2_domains)]
    injection_flags = F.transform(
        F.split("content", "\n"),
        lambda line: line.contains(SETTINGS_FILE) & contains_any(line, markers),
    )
    flagged = flagged_configs(
        files, servers, threats, position=F.array_position(injection_flags, True)
    )
    if threats.domain_index:
        numbered_lines = F.posexplode(F.split("content", "\n")).alias("index", "line")
        configs = files.filter(is_site_config() & is_file()).withColumn(
            "site_dir", parent("path")
        )
        settings_lines = configs.select(*SITE_KEY, numbered_lines).filter(
            F.col("line").contains(SETTINGS_FILE)
        )
        c2_matches = threats.domain_index.matches(settings_lines, "line")
        first_c2_lines = c2_matches.groupBy(*SITE_KEY).agg(
            (F.min("index") + 1).alias("named")
        )
        position = F.least(F.nullifzero("position"), "named")
        flagged = flagged.join(first_c2_lines, SITE_KEY, "left").withColumn(
            "position", position
        )
    is_confirmed = F.col("position") > 0
    triage = (
        F.when(is_confirmed, "CONFIRMED")
        .when(F.col("indicators") == "config_size", "SIZE_ONLY")
        .otherwise("REVIEW")
    )
    line_no = F.when(is_confirmed, F.col("position").cast("int"))
    return flagged.select(
        *SITE_KEY, "indicators", line_no.alias("line_no"), triage.alias("triage")
    )


def config_backup_diff(
    files: DataFrame,
    servers: DataFrame,
    threats: Threats,
    before: datetime = ATTACK_START,
) -> DataFrame:
    """Diff each flagged config against its latest backup older than `before`.

    Only counts of added and removed lines are returned, because the lines contain passwords.
    """
    path = F.col("path")
    non_empty_lines = F.array_remove(lines("content"), "")
    is_config_backup = (
        is_file()
        & path.endswith("/" + CONFIG_FILE)
        & path.rlike(r"/backup[^/]*/[^/]+\z")
        & F.col("content").isNotNull()
        & (F.col("mtime") < timestamp_literal(before))
    )
    latest_backups = (
        files.filter(is_config_backup)
        .withColumns({"site_dir": parent(parent(path)), "lines": non_empty_lines})
        .groupBy(*SITE_KEY)
        .agg(_latest_entry("path", "lines").alias("copy"))
    )
    flagged = flagged_configs(files, servers, threats, content=F.col("content"))
    return flagged.join(latest_backups, SITE_KEY, "left").select(
        *SITE_KEY,
        F.col("copy.path").alias("copy_path"),
        F.array_size(F.array_except(non_empty_lines, "copy.lines"))
        .cast("bigint")
        .alias("n_added"),
        F.array_size(F.array_except("copy.lines", non_empty_lines))
        .cast("bigint")
        .alias("n_removed"),
    )


def clean_restore_points(
    states: DataFrame,
    files: DataFrame,
    retention: RetentionPolicy,
    before: datetime = ATTACK_START,
) -> DataFrame:
    """Find each compromised site's latest vhost backup older than `before`; flag it if expired."""
    candidates = (
        backup_files(files, retention.root)
        .filter(
            (F.col("size_bytes") > 0) & (F.col("mtime") < timestamp_literal(before))
        )
        .groupBy("server", "vhost")
        .agg(
            F.count("*").alias("n_candidates"),
            _latest_entry("path", "mtime").alias("backup"),
        )
    )
    vhost = extract_vhost(join_path("site_dir", ""), retention.root)
    sites = states.filter("compromised").select(*SITE_KEY, vhost.alias("vhost"))
    joined = lookup_join(
        sites, candidates, ["server", "vhost"], "left", spread_by=["site_dir"]
    )
    return joined.select(
        *SITE_KEY,
        F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
        F.col("backup.path").alias("backup_path"),
        F.col("backup.mtime").alias("backup_mtime"),
        (F.col("backup.mtime") <= retention.cutoff()).alias("would_expire"),
    )


def remediation_worklist(evidence: DataFrame) -> DataFrame:
    """Derive one remediation action per file or directory from the confirmed clues.

    Restoring or deleting a file takes priority over inspecting it. A file inside nested sites is
    assigned to the innermost site.
    """
    indicator = F.col("indicator")
    action = (
        F.when(indicator.isin(*CONFIG_INDICATORS), "RESTORE_CONFIG")
        .when(indicator == "dropper", "DELETE_DROPPER")
        .when(indicator == "c2_reference", "INSPECT_FILE")
        .when(F.col("compromised"), "REMOVE_PLUGIN")
        .when(F.array_contains("modules", F.col("slug")), "REMOVE_MODULE")
        .otherwise("CHECK_VERSION")
    )
    module_path = F.when(
        F.col("action") == "REMOVE_MODULE", join_path("path", MODULE_DIR)
    )
    priority = F.struct(F.col("action") != "INSPECT_FILE", F.length("site_dir"))
    return (
        evidence.filter(F.col("slug").isNull() | (indicator == "plugin"))
        .withColumn("action", action)
        .withColumn("path", F.coalesce(module_path, "path"))
        .groupBy(*ENTRY_KEY)
        .agg(F.max_by(F.struct("action", "site_dir"), priority).alias("step"))
        .select(*ENTRY_KEY, "step.*")
    )
