"""Analyze the scripts that sites load, directly or transitively, and the hosts that serve them."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwarden.functions.http import resolve_url, script_sources, url_host
from fleetwarden.functions.text import digest, contains_any_ignore_case
from fleetwarden.operators.audit.page_checks import page_text
from fleetwarden.operators.audit.requests import (
    AUDIT_KEY,
    CART,
    CHECKOUT,
    DEFAULT_PATHS,
    latest_readings,
    planned_requests,
    with_reachability,
    with_reading,
)
from fleetwarden.operators.graphs import shortest_hop_counts
from fleetwarden.sources.scratch import materialize
from fleetwarden.tasks import run_concurrently

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%; small counts are nearly exact.
_SKETCH_BITS = 14


def _pages_with_scripts(
    audits: DataFrame, captures: DataFrame, *path_ords: int
) -> DataFrame:
    """Return script `sources` per page of each reachable audit, limited to `path_ords` if given."""
    capture_filter = request_filter = F.col("method") == "GET"
    if path_ords:
        urls = [
            F.concat("target", F.lit(DEFAULT_PATHS[path_ord])) for path_ord in path_ords
        ]
        capture_filter &= F.col("url").isin(*urls)
        request_filter &= F.col("path_ord").isin(*path_ords)
    sources = latest_readings(
        captures.filter(capture_filter), script_sources(page_text())
    )
    requests = planned_requests(with_reachability(audits, captures).filter("reachable"))
    return (
        with_reading(requests.filter(request_filter), sources)
        .filter(F.col("reading").isNotNull())
        .select(*AUDIT_KEY, "path_ord", F.col("reading").alias("sources"))
    )


def _resolve_script_urls(sources: Column | str) -> Column:
    return F.array_distinct(
        F.transform(sources, lambda src: resolve_url(src, "target"))
    )


def script_references(audits: DataFrame, captures: DataFrame) -> DataFrame:
    """Return each page's raw and resolved script URLs, preserving order and duplicates."""
    return (
        _pages_with_scripts(audits, captures)
        .select(*AUDIT_KEY, "path_ord", F.posexplode("sources").alias("ord", "src"))
        .withColumn("url", resolve_url(F.col("src"), "target"))
    )


def payment_script_changes(audits: DataFrame, captures: DataFrame) -> DataFrame:
    """Diff each cart or checkout page's scripts against the previous scan that captured it."""
    scan_window = Window.partitionBy("target", "path_ord").orderBy("scan_id")
    differences = F.create_map(
        F.lit("ADDED"),
        F.array_except("urls", "earlier"),
        F.lit("REMOVED"),
        F.array_except("earlier", "urls"),
    )
    page_key = ["target", "path_ord", "scan_id"]
    return (
        _pages_with_scripts(audits, captures, CART, CHECKOUT)
        .select(*page_key, _resolve_script_urls("sources").alias("urls"))
        .withColumn("prev_scan_id", F.lag("scan_id").over(scan_window))
        .withColumn("earlier", F.lag("urls").over(scan_window))
        .select(
            *page_key, "prev_scan_id", F.explode(differences).alias("change", "changed")
        )
        .select(*page_key, F.explode("changed").alias("url"), "prev_scan_id", "change")
    )


def script_host_reach(references: DataFrame) -> DataFrame:
    """Count references and approximate distinct sites and scripts per third-party script host.

    HyperLogLog sketches are merged before the shuffle, so widely used hosts do not cause skew.
    """

    def approx_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, _SKETCH_BITS))

    return (
        references.filter(F.col("url").rlike(r"(?i)\Ahttps?://"))
        .withColumn("host", url_host("url"))
        .filter(~F.col("host").eqNullSafe(url_host("target")))
        .groupBy("host")
        .agg(
            F.count("*").alias("n_references"),
            approx_distinct("target").alias("approx_targets"),
            approx_distinct("url").alias("approx_scripts"),
        )
    )


def script_load_closure(audits: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the transitive closure of each audit's scripts, with load depth and capture status."""
    script_key = [*AUDIT_KEY, "url"]
    # Only URLs containing ".js" count as loadable scripts, which keeps pages out of the graph.
    is_script = (F.col("method") == "GET") & contains_any_ignore_case("url", ".js")
    reading = F.struct(
        "ok", _resolve_script_urls(script_sources("body")).alias("loads")
    )
    scripts = latest_readings(captures.filter(is_script), reading).select(
        *script_key, "reading.*"
    )
    direct = script_references(audits, captures).select(*script_key).distinct()
    scripts, direct = run_concurrently(
        audits.sparkSession,
        partial(materialize, scripts, "scripts"),
        partial(materialize, direct, "direct-scripts"),
    )
    node = digest(*script_key).alias("node")
    dependencies = scripts.select(*AUDIT_KEY, node, F.explode("loads").alias("url"))
    edges = materialize(
        dependencies.withColumn("neighbor", digest(*script_key)), "script-edges"
    )
    # Most scripts have no dependencies, so seed the traversal only with those that do.
    seeds = direct.join(scripts.filter(F.array_size("loads") > 0), script_key).select(
        node
    )
    indirect = edges.join(shortest_hop_counts(seeds, edges), "node")
    return (
        direct.withColumn("depth", F.lit(1))
        .union(indirect.select(*script_key, F.col("hops") + 2))
        .groupBy(*script_key)
        .agg(F.min("depth").alias("depth"))
        .join(scripts, script_key, "left")
        .select(*script_key, "depth", F.coalesce("ok", F.lit(False)).alias("captured"))
    )
