"""Evaluate a rule profile against all audits and aggregate the findings."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.operators.audit.checks import ERROR, FAIL, PASS, WARN, make_finding
from fleetwarden.operators.audit.page_checks import (
    TRACKER,
    TRACKER_SCRIPT,
    page_text,
    tracker_script_url,
)
from fleetwarden.operators.audit.profiles import STANDARD, Profile
from fleetwarden.operators.audit.requests import (
    AUDIT_KEY,
    HOME,
    REQUEST_KEY,
    prefilter_captures,
    latest_readings,
    planned_requests,
    with_reachability,
    with_reading,
)
from fleetwarden.operators.audit.site_rules import attach_page
from fleetwarden.operators.keyed import latest_per_key
from fleetwarden.sources.scratch import materialize


def extract_capture_facts(captures: DataFrame, profile: Profile) -> DataFrame:
    """Extract the facts the profile needs from each capture, in one pass without a shuffle."""
    path = F.substr("url", F.length("target") + 1)
    prepared = captures.withColumns({"path": path, "page": page_text()})
    return prepared.select(
        *REQUEST_KEY, "path", "capture_id", "ok", profile.reading.alias("reading")
    )


def reachability_severity(profile: Profile = STANDARD) -> Column:
    """Map an audit's `reachable` flag to a severity."""
    return F.when(F.col("reachable"), profile.reachable_is).otherwise(ERROR)


def _explode_site_results(sites: DataFrame, results: Column) -> DataFrame:
    return (
        sites.select(*AUDIT_KEY, F.inline(results))
        .filter(F.col("path_ord").isNotNull())
        .select(*AUDIT_KEY, "path_ord", "url", "finding.*")
        .withColumn("capture_id", F.lit(None).cast("bigint"))
    )


def _site_findings(
    responses: DataFrame, readings: DataFrame, profile: Profile
) -> DataFrame:
    """Apply the site rules.

    Do not filter rows by method here: predicate pushdown would cause a second scan of the captured
    headers and bodies. Without the filter, all joins reuse a single shuffle of the readings.
    """
    masked = responses.withColumn(
        "reading", F.when(F.col("method") == "GET", F.col("reading"))
    )
    # Keep the home page rows so that sites with no facts still appear in the result.
    relevant = masked.filter(profile.tells_about_site | (F.col("path_ord") == HOME))
    sites = relevant.groupBy(*AUDIT_KEY).agg(*profile.first_pages)
    if TRACKER_SCRIPT in profile.checks:
        page = F.col(TRACKER.name)
        script_request = {
            "method": page["method"],
            "url": tracker_script_url(page["facts"]),
        }
        scripts = readings.filter(TRACKER_SCRIPT.facts().isNotNull())
        sites = with_reading(sites.withColumns(script_request), scripts)
    return _explode_site_results(sites, profile.site_findings)


def evaluate_audits(
    audits: DataFrame, capture_facts: DataFrame, profile: Profile
) -> DataFrame:
    """Return all findings, given the output of `extract_capture_facts` for the same profile.

    `audits` must have a `reachable` column; unreachable audits skip all other checks. Findings are
    not deduplicated.
    """
    readings = latest_readings(
        capture_facts.filter(profile.covers_capture), F.col("reading")
    )
    requests = planned_requests(audits.filter("reachable")).filter(
        profile.covers_request
    )
    responses = with_reading(requests, readings)

    finding_dfs = []
    if profile.reachable_is:
        reachability = attach_page(
            None, make_finding("reachable", reachability_severity(profile))
        )
        finding_dfs.append(_explode_site_results(audits, F.array(reachability)))
    if profile.response_findings is not None:
        findings = F.inline(profile.response_findings)
        finding_dfs.append(
            responses.select(
                *AUDIT_KEY, "path_ord", "url", findings, "reading.capture_id"
            )
        )
    if profile.site_rules:
        finding_dfs.append(_site_findings(responses, readings, profile))
    return reduce(DataFrame.unionByName, finding_dfs)


def audit_findings(
    audits: DataFrame, captures: DataFrame, profile: Profile = STANDARD
) -> DataFrame:
    """Run the audits and return each finding with its scan_id, target, path_ord and url.

    Response-level findings also have a `capture_id`, which is null if no response was captured.
    """
    audits = with_reachability(audits, captures)
    return evaluate_audits(audits, extract_capture_facts(captures, profile), profile)


def compliance_summary(findings: DataFrame) -> DataFrame:
    """Count each audit's findings by severity. An audit passes if reachable with no failures."""
    severity = F.col("severity")
    totals = findings.groupBy(*AUDIT_KEY).agg(
        F.count_if(severity == PASS).alias("n_pass"),
        F.count_if(severity == FAIL).alias("n_fail"),
        F.count_if(severity == WARN).alias("n_warn"),
        F.bool_and(severity != ERROR).alias("reachable"),
    )
    return totals.withColumn("passed", F.col("reachable") & (F.col("n_fail") == 0))


def latest_compliance(audits: DataFrame, captures: DataFrame) -> DataFrame:
    """Evaluate only the latest audit of each target and return its totals and `server`."""
    latest = latest_per_key(
        audits.select(*AUDIT_KEY, "extra_paths", "server"), ["target"], "scan_id"
    )
    latest = materialize(latest, "latest-audits")
    totals = compliance_summary(
        audit_findings(latest, prefilter_captures(latest, captures))
    )
    return totals.join(latest.select(*AUDIT_KEY, "server"), AUDIT_KEY)


def uncaptured_audit_summary(audits: DataFrame) -> DataFrame:
    """Return the compliance summary for audits that have no captures."""
    return compliance_summary(audits.withColumn("severity", F.lit(ERROR)))
