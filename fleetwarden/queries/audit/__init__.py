"""Website audit queries that evaluate each site's compliance from captured HTTP responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwarden.operators.audit import (
    census,
    clusters,
    findings,
    header_checks,
    page_checks,
    profiles,
    refetch,
    requests,
    responses,
    scripts,
    trends,
)
from fleetwarden.operators.audit.checks import Check
from fleetwarden.operators.audit.profiles import REPORTING, STANDARD, WINDOWS, Profile
from fleetwarden.operators.audit.requests import AUDIT_KEY
from fleetwarden.plans.audit import IssueRegister, run_audit, write_reports
from fleetwarden.sources.fleet import Fleet
from fleetwarden.sources.scratch import scratch_folder
from fleetwarden.streaming.audit import live_totals_table, track_compliance


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    fleet = Fleet(spark, data_dir)
    return requests.requested_audits(fleet["scan_targets"]), fleet["http_captures"]


def _compute_findings(
    spark: SparkSession, data_dir: str, profile: Profile = STANDARD
) -> DataFrame:
    return findings.audit_findings(*_load_inputs(spark, data_dir), profile)


def _findings_for_check(check: Check, spark: SparkSession, data_dir: str) -> DataFrame:
    return _compute_findings(spark, data_dir, Profile((check,)))


def _written_findings(
    profile: Profile, spark: SparkSession, data_dir: str
) -> DataFrame:
    fleet = Fleet(spark, data_dir)
    output_dir = scratch_folder(spark, "audit")
    tables = run_audit(
        fleet["scan_targets"], fleet["http_captures"], output_dir, profile
    )
    return tables.findings.read().drop(
        "remedy", "url", "subject", "detail", "found", "capture_id"
    )


def http_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audit job and return all findings with remediation advice."""
    return _written_findings(STANDARD, spark, data_dir)


def http_audit_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all findings under the Windows profile, which has fewer and less strict rules."""
    return _written_findings(WINDOWS, spark, data_dir).drop("advice")


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the site reports and return each entry's page, finding and remediation."""
    fleet = Fleet(spark, data_dir)
    output_dir = scratch_folder(spark, "audit")
    tables = run_audit(
        fleet["scan_targets"], fleet["http_captures"], output_dir, REPORTING
    )
    write_reports(tables, fleet["scan_targets"])
    return tables.report_entries.read().drop("check_no")


def audit_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests used to audit each site, with their matching captures."""
    return requests.audit_plan(*_load_inputs(spark, data_dir))


def audit_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests to refetch, with the header results evaluated without a response."""
    return refetch.refetch_plan(*_load_inputs(spark, data_dir))


def header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per captured status or header line, with its position and redirect hop."""
    return responses.header_rows(Fleet(spark, data_dir)["http_captures"])


def response_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capture's hop count, final status and first Cache-Control value."""
    return responses.response_summary(Fleet(spark, data_dir)["http_captures"])


def reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each site responded. Unreachable sites are excluded from further checks."""
    return requests.with_reachability(*_load_inputs(spark, data_dir)).select(
        *AUDIT_KEY,
        F.lit("reachable").alias("rule"),
        "reachable",
        findings.reachability_severity().alias("severity"),
    )


def banner_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each home page's headers disclose software names and versions."""
    return _findings_for_check(header_checks.BANNERS, spark, data_dir).select(
        *AUDIT_KEY, "rule", "severity"
    )


def cookie_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each server-set cookie for missing HttpOnly, Secure and SameSite attributes."""
    return _findings_for_check(header_checks.COOKIES, spark, data_dir).selectExpr(
        *AUDIT_KEY,
        "rule",
        "path_ord",
        "ord",
        "subject as cookie",
        "detail as missing",
        "severity",
    )


def sensitive_cache_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the login, admin, cart, checkout and account pages disable caching."""
    return _findings_for_check(
        header_checks.SENSITIVE_CACHE, spark, data_dir
    ).selectExpr(*AUDIT_KEY, "path_ord", "rule", "detail as missing", "severity")


def public_cache_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the home and shop pages declare a caching policy."""
    return _findings_for_check(header_checks.PUBLIC_CACHE, spark, data_dir).selectExpr(
        *AUDIT_KEY, "path_ord", "rule", "found as cache_control", "severity"
    )


def security_header_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each home page for the six recommended security headers."""
    return _findings_for_check(
        header_checks.SECURITY_HEADERS, spark, data_dir
    ).selectExpr(
        *AUDIT_KEY, "ord", "rule", "subject as header", "found as value", "severity"
    )


def js_cookie_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether cookies set by inline JavaScript appear to have the Secure attribute."""
    return _findings_for_check(page_checks.JS_COOKIES, spark, data_dir).selectExpr(
        *AUDIT_KEY, "path_ord", "ord", "rule", "found as evidence", "severity"
    )


def sourcebuster_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each site's Sourcebuster tracker is configured to set secure cookies."""
    return _compute_findings(spark, data_dir, profiles.SOURCEBUSTER_ONLY).selectExpr(
        *AUDIT_KEY, "rule", "path_ord", "found as script_url", "severity"
    )


def wpforms_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites using WPForms visitor tracking, with the cookie, script or code as evidence."""
    return _compute_findings(spark, data_dir, profiles.WPFORMS_ONLY).selectExpr(
        *AUDIT_KEY, "rule", "path_ord", "found as evidence", "severity"
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find audits that saw no cookies or no cookie code, making those checks inconclusive."""
    return _compute_findings(spark, data_dir, profiles.GAPS_ONLY).select(
        *AUDIT_KEY, "rule", "severity"
    )


def compliance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audit's PASS, FAIL and WARN counts, and whether the site passed."""
    return findings.compliance_summary(_compute_findings(spark, data_dir))


def compliance_summary_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audit's totals under the Windows rule profile."""
    return findings.compliance_summary(_compute_findings(spark, data_dir, WINDOWS))


def compliance_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming compliance job over all captures and return the stored totals."""
    fleet = Fleet(spark, data_dir)
    output_dir = scratch_folder(spark, "compliance")
    captures = fleet.stream("http_captures")
    track_compliance(captures, fleet["scan_targets"], output_dir).awaitTermination()
    return live_totals_table(spark, output_dir).read()


def audit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's new, worsened, improved and fixed issues between consecutive scans."""
    return trends.audit_drift(_compute_findings(spark, data_dir))


def issue_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all scans into the issue register and return its open and closed issues."""
    register = IssueRegister(spark, scratch_folder(spark, "issues"))
    return register.merge(_compute_findings(spark, data_dir)).read()


def rule_failure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failing sites by scan, rule and hosting server to help prioritize fixes."""
    audits, captures = _load_inputs(spark, data_dir)
    return census.rule_failure_rollup(findings.audit_findings(audits, captures), audits)


def cookie_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every cookie name in the fleet with its prevalence and missing flags."""
    return census.cookie_inventory(
        _findings_for_check(header_checks.COOKIES, spark, data_dir)
    )


def software_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sites disclosing each software product and version, per scan."""
    return census.software_census(*_load_inputs(spark, data_dir))


def audit_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites with similar rule failures into at most eight clusters."""
    return clusters.audit_profile_clusters(_compute_findings(spark, data_dir))


def script_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the scripts referenced by each page, with their resolved URLs."""
    return scripts.script_references(*_load_inputs(spark, data_dir))


def payment_script_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scripts added or removed on cart and checkout pages, which may be card skimmers."""
    return scripts.payment_script_changes(*_load_inputs(spark, data_dir))


def script_host_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sites and scripts exposed to a compromise of each third-party script host."""
    return scripts.script_host_reach(script_references(spark, data_dir))


def script_load_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scripts that each site loads, directly or transitively."""
    return scripts.script_load_closure(*_load_inputs(spark, data_dir))
