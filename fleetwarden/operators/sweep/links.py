"""Assess the scope of a compromise through shared secrets and host co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwarden.functions.paths import join_path
from fleetwarden.functions.text import ascii_lower, digest, fingerprint
from fleetwarden.operators.graphs import (
    symmetrize_edges,
    connected_components,
    shortest_hop_counts,
)
from fleetwarden.operators.keyed import lookup_join
from fleetwarden.operators.search import PatternIndex
from fleetwarden.operators.sweep.sites import (
    ENTRY_KEY,
    SITE_KEY,
    defined_value,
    discover_sites,
    is_php_file,
    readable_php,
)
from fleetwarden.operators.sweep.threats import CONFIG_FILE, Threats, rule_table
from fleetwarden.sources.scratch import materialize

SECRET_NAMES = ("DB_PASSWORD", "AUTH_KEY")
# Shorter secrets are likely to match file content by chance.
MIN_SECRET_LENGTH = 8

_URL_HOST_PATTERN = "(?i)https?://([a-z0-9.-]+)"


def _shared_secret_edges(files: DataFrame, servers: DataFrame) -> DataFrame:
    """Build edges from each site to one representative site per secret, avoiding all-pairs edges.

    Secrets are hashed during the scan, and the edges contain only site IDs.
    """
    secret_hashes = F.array(
        *[fingerprint(defined_value(name)) for name in SECRET_NAMES]
    )
    join_keys = ["name_no", "hash"]
    site_secrets = (
        discover_sites(files, servers, secrets=secret_hashes)
        .select(
            digest(*SITE_KEY).alias("node"), F.posexplode("secrets").alias(*join_keys)
        )
        .filter(F.col("hash").isNotNull())
    )
    shared_secrets = (
        site_secrets.groupBy(*join_keys)
        .agg(F.min("node").alias("neighbor"), F.count("*").alias("n_holders"))
        .filter(F.col("n_holders") > 1)
    )
    edges = lookup_join(site_secrets, shared_secrets, join_keys, spread_by=["node"])
    return edges.filter(F.col("node") != F.col("neighbor")).select("node", "neighbor")


def shared_secret_groups(
    files: DataFrame, servers: DataFrame, states: DataFrame
) -> DataFrame:
    """Group sites across servers into connected components by shared passwords or keys."""
    components = connected_components(_shared_secret_edges(files, servers))
    members = (
        states.select(*SITE_KEY, "compromised", digest(*SITE_KEY).alias("node"))
        .join(components, "node", "left")
        .select(*SITE_KEY, "compromised", "component")
    )
    members = materialize(members, "group-members")
    connected_sites = members.filter(F.col("component").isNotNull())
    component_stats = connected_sites.groupBy("component").agg(
        F.min(F.struct(*SITE_KEY)).alias("least"),
        F.count("*").alias("group_size"),
        F.count_if("compromised").alias("n_compromised"),
    )
    grouped_sites = lookup_join(
        connected_sites, component_stats, ["component"], spread_by=SITE_KEY
    ).select(
        *SITE_KEY,
        F.col("least.server").alias("group_server"),
        F.col("least.site_dir").alias("group_site"),
        "group_size",
        "n_compromised",
    )
    isolated_sites = members.filter(F.col("component").isNull())
    return grouped_sites.union(
        isolated_sites.select(
            *SITE_KEY, *SITE_KEY, F.lit(1), F.col("compromised").cast("int")
        )
    )


def stray_secrets(
    files: DataFrame, servers: DataFrame, min_length: int = MIN_SECRET_LENGTH
) -> DataFrame:
    """Find PHP files, excluding site configs, that contain a password or key still in use.

    Returns one row per file and `secret_name`, with counts of the matched secrets and the sites
    using them. Every file is searched for every site's secrets. Secret values are never returned.
    """
    secret_structs = [
        F.struct(F.lit(name), defined_value(name)) for name in SECRET_NAMES
    ]
    secrets = F.array(*secret_structs).cast(
        "array<struct<secret_name: string, pattern: string>>"
    )
    sites = materialize(discover_sites(files, servers, secrets=secrets), "secrets")
    active_secrets = (
        sites.select(F.inline("secrets"))
        .filter(F.length("pattern") >= min_length)
        .groupBy("pattern", "secret_name")
        .count()
    )
    configs = sites.select("server", join_path("site_dir", CONFIG_FILE).alias("path"))
    matches = PatternIndex(active_secrets.select("pattern")).matches(
        readable_php(files), "content"
    )
    leaks = matches.distinct().join(configs, ENTRY_KEY, "left_anti")
    return (
        lookup_join(leaks, active_secrets, ["pattern"], spread_by=ENTRY_KEY)
        .groupBy(*ENTRY_KEY, "secret_name")
        .agg(F.count("*").alias("n_secrets"), F.sum("count").alias("n_sites"))
    )


def c2_related_hosts(files: DataFrame, threats: Threats) -> DataFrame:
    """Find hosts linked to a C2 domain by co-occurrence in PHP files, with the shortest distance.

    Traverses a bipartite graph of hosts and the host sets that contain them. Files with identical
    hosts share one set node, so no file is ever exploded into host pairs.
    """
    raw_hosts = F.regexp_extract_all("content", F.lit(_URL_HOST_PATTERN), 1)
    hosts = F.sort_array(
        F.array_distinct(F.transform(raw_hosts, lambda host: ascii_lower(host)))
    )
    host_sets = (
        files.filter(is_php_file() & F.col("content").contains("://"))
        .select(*ENTRY_KEY, hosts.alias("hosts"))
        .distinct()
        .groupBy("server", "hosts")
        .agg(F.count("*").alias("n_files"))
    )
    host_sets = materialize(host_sets, "host-sets")
    # Hostnames never contain "#", so the prefix keeps set IDs from colliding with host nodes.
    set_id = F.concat(F.lit("#"), F.sha2(F.array_join("hosts", " "), 256))
    memberships = (
        host_sets.filter(F.size("hosts") > 1)
        .select("hosts")
        .distinct()
        .withColumn("node", set_id)
        .select("node", F.explode("hosts").alias("neighbor"))
    )
    edges = materialize(symmetrize_edges(memberships), "host-edges")

    host_references = host_sets.select(
        "server", "n_files", F.explode("hosts").alias("host")
    )
    label_counts = F.sequence(F.lit(1), F.size(F.split("host", r"\.")))
    suffixes = F.transform(
        label_counts,
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    host_suffixes = (
        host_references.select("host")
        .distinct()
        .withColumn("pattern", F.explode(suffixes))
    )
    c2_domains = rule_table(files.sparkSession, threats.c2_domains)
    c2_hosts = lookup_join(
        host_suffixes, c2_domains, ["pattern"], "left_semi", spread_by=["host"]
    )
    host_stats = host_references.groupBy("host").agg(
        F.sum("n_files").alias("n_files"), F.count_distinct("server").alias("n_servers")
    )
    seeds = c2_hosts.select(F.col("host").alias("node"))
    hop_counts = shortest_hop_counts(seeds, edges)
    distance = (F.col("hops") / 2).cast("int")
    return hop_counts.select(
        F.col("node").alias("host"), distance.alias("distance")
    ).join(host_stats, "host")
