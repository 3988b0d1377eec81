"""Compromise sweep queries for detection, severity assessment and incident response."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwarden.operators.backups.retention import RetentionPolicy
from fleetwarden.operators.sweep import (
    anomalies,
    evidence,
    links,
    ranking,
    response,
    signatures,
    sites,
    timeline,
    verdicts,
)
from fleetwarden.operators.sweep.clues import (
    COMPROMISE_INDICATORS,
    STRUCTURE_INDICATORS,
)
from fleetwarden.operators.sweep.report import report_sections
from fleetwarden.operators.sweep.threats import Threats
from fleetwarden.plans.scoring import run_scoring
from fleetwarden.sources.fleet import DEFAULT_AS_OF, Fleet
from fleetwarden.sources.scratch import scratch_folder
from fleetwarden.sources.server_files import read_server_files
from fleetwarden.streaming.sweep import live_verdicts_table, track_verdicts

# Analyst verdicts from this trailing window form the test set; the model trains on earlier ones.
HELD_OUT_PERIOD = timedelta(days=4)

_COMPROMISE_ONLY = ("site", *COMPROMISE_INDICATORS)


def _load_inventory(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    fleet = Fleet(spark, data_dir)
    return fleet.inventory(), fleet["fleet_servers"]


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, Threats]:
    return *_load_inventory(spark, data_dir), Threats.from_table(
        Fleet(spark, data_dir)["threat_list"]
    )


def site_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sweep verdict for each site without writing any output."""
    return verdicts.site_verdicts(verdicts.site_states(*_load_inputs(spark, data_dir)))


def site_verdicts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming sweep over the full inventory and return the stored verdicts."""
    _, servers, threats = _load_inputs(spark, data_dir)
    files = Fleet(spark, data_dir).stream("file_entries")
    output_dir = scratch_folder(spark, "verdicts")
    track_verdicts(files, servers, threats, output_dir).awaitTermination()
    return live_verdicts_table(spark, output_dir).read()


def sweep_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every piece of evidence supporting the verdicts, with its site and path."""
    indicators = evidence.all_evidence(*_load_inputs(spark, data_dir))
    return indicators.select(*sites.SITE_KEY, "indicator", "slug", "detail", "path")


def discover_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every WordPress installation under a vhosts root, with its config file size."""
    return sites.discover_sites(
        *_load_inventory(spark, data_dir), config_bytes=F.col("size_bytes")
    )


def config_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indicators of compromise in each site's config file."""
    return evidence.config_indicators(*_load_inputs(spark, data_dir))


def affected_plugins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find installed plugins that are on the threat list."""
    return evidence.affected_plugins(
        verdicts.site_states(*_load_inputs(spark, data_dir), STRUCTURE_INDICATORS)
    )


def backdoor_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each affected plugin still contains the backdoor module and its main file."""
    return evidence.backdoor_modules(
        verdicts.site_states(*_load_inputs(spark, data_dir), STRUCTURE_INDICATORS)
    )


def signature_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match known malware signatures against the PHP files in backdoor modules."""
    return evidence.signature_matches(*_load_inputs(spark, data_dir))


def signature_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive candidate signatures from malicious files and backtest them across the fleet."""
    fleet = Fleet(spark, data_dir)
    php_files = sites.readable_php(fleet["file_entries"])
    labels = signatures.review_verdicts(fleet["file_reviews"])
    candidates = signatures.proposed_signatures(php_files, labels)
    return signatures.backtest_signatures(candidates, php_files, labels)


def dropper_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find droppers in site roots whose names mimic a core file."""
    return evidence.dropper_files(
        *_load_inventory(spark, data_dir), "size_bytes", "mtime"
    )


def c2_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PHP files outside plugin folders that reference a command-and-control (C2) domain."""
    return evidence.c2_references(*_load_inputs(spark, data_dir))


def infection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sweep totals and alert level for each server."""
    servers = Fleet(spark, data_dir)["fleet_servers"]
    return verdicts.infection_summary(site_verdicts(spark, data_dir), servers)


def plugin_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each threat-listed plugin's prevalence and how often its sites were compromised."""
    states = verdicts.site_states(*_load_inputs(spark, data_dir))
    return response.plugin_exposure(states, Fleet(spark, data_dir)["threat_list"])


def plugin_patch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each affected plugin is on a patched version and has had its loader removed."""
    files, servers, threats = _load_inputs(spark, data_dir)
    states = verdicts.site_states(files, servers, threats, STRUCTURE_INDICATORS)
    return response.plugin_patch_status(states, files)


def config_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify flagged config files as confirmed infected, oversized only or needing review."""
    return response.config_triage(*_load_inputs(spark, data_dir))


def config_backup_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines added and removed in each flagged config file since its pre-attack backup."""
    return response.config_backup_diff(*_load_inputs(spark, data_dir))


def config_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute config file size quantiles to help tune the size alert threshold."""
    return sites.config_size_quantiles(*_load_inventory(spark, data_dir))


def clean_restore_points(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each compromised site's latest pre-attack backup and whether it has expired."""
    files, servers, threats = _load_inputs(spark, data_dir)
    states = verdicts.site_states(files, servers, threats, _COMPROMISE_ONLY)
    return response.clean_restore_points(states, files, RetentionPolicy(as_of))


def infection_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each compromised site's PHP files modified within an hour of an infected file."""
    files, servers, threats = _load_inputs(spark, data_dir)
    indicators = evidence.all_evidence(files, servers, threats, _COMPROMISE_ONLY)
    return timeline.infection_timeline(files, indicators)


def rare_core_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find core files whose content is rare across sites, which suggests tampering."""
    files, servers = _load_inventory(spark, data_dir)
    return anomalies.rare_core_files(files, sites.discover_sites(files, servers))


def lookalike_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PHP files in site roots whose names mimic a common file."""
    files, servers = _load_inventory(spark, data_dir)
    return anomalies.lookalike_files(files, sites.discover_sites(files, servers))


def dropper_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find renamed copies and near-duplicates of known droppers across the fleet."""
    files, servers = _load_inventory(spark, data_dir)
    return anomalies.dropper_near_copies(
        files, evidence.dropper_files(files, servers, "content")
    )


def unusual_site_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites with a clean verdict by how anomalous their PHP files are."""
    files = Fleet(spark, data_dir)["file_entries"]
    return ranking.unusual_site_ranking(files, site_verdicts(spark, data_dir))


def shared_secret_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites that share passwords or keys; one breach requires rotation across the group."""
    files, servers, threats = _load_inputs(spark, data_dir)
    states = verdicts.site_states(files, servers, threats, _COMPROMISE_ONLY)
    return links.shared_secret_groups(files, servers, states)


def stray_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PHP files, other than site config files, that contain an active password or key."""
    return links.stray_secrets(*_load_inventory(spark, data_dir))


def c2_related_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts linked to C2 domains, directly or transitively, by co-occurrence in PHP files."""
    files, _, threats = _load_inputs(spark, data_dir)
    return links.c2_related_hosts(files, threats)


def malicious_php_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Score every readable PHP file from 0 to 1 using a model trained on analyst verdicts."""
    fleet = Fleet(spark, data_dir)
    output_dir = scratch_folder(spark, "scoring")
    files = fleet["file_entries"]
    reviews = fleet["file_reviews"]
    return run_scoring(
        files, reviews, output_dir, as_of - HELD_OUT_PERIOD
    ).scores.read()
