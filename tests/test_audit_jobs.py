"""Audit jobs are restartable, idempotent and independent of input order."""

import pytest

from fleetwarden.operators.audit.profiles import REPORTING, WINDOWS
from fleetwarden.plans.audit import (
    IssueRegister,
    ingest_captures,
    run_audit,
    write_reports,
)
from tests.support import (
    NOW,
    Stopped,
    make_df,
    collect_sorted_rows,
    stopping_before_commit_of,
)


def homepage_capture_row(capture_id, scan_id, target, ok=True):
    body = f"page {capture_id}"
    return (
        capture_id,
        scan_id,
        target,
        "GET",
        target + "/",
        NOW,
        ok,
        "HTTP/2 200",
        body,
    )


def test_rerun_overwrites_only_its_own_scan(spark, tmp_path):
    requests = [
        (1, "s1", "a"),
        (2, "s2", "a"),
        (3, "s2", "b"),
        (4, "s1", "/"),
        (5, "s2", None),
    ]
    targets = make_df(
        spark, "scan_targets", [(*request, None, None) for request in requests]
    )
    captures = make_df(
        spark,
        "http_captures",
        [homepage_capture_row(1, "s1", "a"), homepage_capture_row(2, "s2", "a")],
    )
    tables = run_audit(targets, captures, tmp_path, WINDOWS)
    status_columns = ["scan_id", "target", "exit_status"]
    assert collect_sorted_rows(tables.totals.read(), *status_columns) == [
        ("s1", "a", 5),
        ("s2", "a", 5),
        ("s2", "b", 1),
    ]
    assert collect_sorted_rows(
        tables.rejected_requests.read(), "request_id", "reason"
    ) == [
        (4, "empty target"),
        (5, "no target"),
    ]
    first_scan_findings = collect_sorted_rows(tables.findings.read(["s1"]))

    run_audit(targets.filter("request_id = 2"), captures.limit(0), tmp_path, WINDOWS)
    assert collect_sorted_rows(tables.findings.read(["s1"])) == first_scan_findings
    assert collect_sorted_rows(tables.findings.read(["s2"]), "target", "severity") == [
        ("a", "ERROR")
    ]
    assert collect_sorted_rows(tables.totals.read(), *status_columns) == [
        ("s1", "a", 5),
        ("s2", "a", 1),
    ]
    assert collect_sorted_rows(tables.rejected_requests.read(), "request_id") == [(4,)]


def test_ingest_is_unaffected_by_late_and_duplicate_batches(spark, tmp_path):
    first_batch = [
        homepage_capture_row(5, "s1", "a", ok=False),
        homepage_capture_row(2, "s1", "b"),
        homepage_capture_row(1, "s2", "a"),
    ]
    second_batch = [
        homepage_capture_row(4, "s1", "a"),
        homepage_capture_row(3, "s1", "b"),
        homepage_capture_row(6, "s1", "b"),
        homepage_capture_row(6, "s1", "b"),
    ]
    for batch in (first_batch, second_batch, first_batch):
        table = ingest_captures(make_df(spark, "http_captures", batch), tmp_path)
    assert collect_sorted_rows(table.read()) == [
        first_batch[2],
        first_batch[0],
        second_batch[2],
    ]


def test_issue_register_recovers_from_interrupted_merge(spark, tmp_path):
    history = ["FAIL", "PASS", None, "FAIL", "FAIL", "WARN", "PASS"]
    rows = [
        (f"s{n}", "a", "reachable", "PASS" if s else "ERROR")
        for n, s in enumerate(history)
    ]
    rows += [(f"s{n}", "a", "server", s) for n, s in enumerate(history) if s]
    findings = spark.createDataFrame(rows, ["scan_id", "target", "rule", "severity"])

    register = IssueRegister(spark, tmp_path).merge(findings.filter("scan_id <= 's3'"))
    reopened_issues = [("a", "server", "s0", "s3", 2, 1, "OPEN", None)]
    assert collect_sorted_rows(register.read()) == reopened_issues
    with stopping_before_commit_of("issues"), pytest.raises(Stopped):
        register.merge(findings)
    assert collect_sorted_rows(register.read()) == reopened_issues
    with stopping_before_commit_of("failed_rules"), pytest.raises(Stopped):
        register.merge(findings)
    for _ in range(2):
        register.merge(findings)
        assert collect_sorted_rows(register.read()) == [
            ("a", "server", "s0", "s4", 3, 1, "CLOSED", "s5")
        ]


def test_merging_late_and_rerun_scans_matches_full_rebuild(spark, tmp_path):
    def make_findings_df(scan_id, **severities):
        rows = [(scan_id, target, "reachable", "PASS") for target in severities]
        rows += [
            (scan_id, target, "server", severity)
            for target, severity in severities.items()
        ]
        return spark.createDataFrame(
            rows, ["scan_id", "target", "rule", "severity"]
        ).coalesce(1)

    first_scan = make_findings_df("s1", a="FAIL", b="FAIL")
    late_scan = make_findings_df("s2", a="PASS", c="FAIL")
    third_scan = make_findings_df("s3", a="FAIL", b="PASS", d="FAIL")
    third_scan_rerun = make_findings_df("s3", a="FAIL", e="FAIL")
    register = IssueRegister(spark, tmp_path).merge(first_scan.union(third_scan))
    register.merge(late_scan).merge(third_scan_rerun)
    assert collect_sorted_rows(register.read()) == [
        ("a", "server", "s1", "s3", 2, 1, "OPEN", None),
        ("b", "server", "s1", "s1", 1, 0, "OPEN", None),
        ("c", "server", "s2", "s2", 1, 0, "OPEN", None),
        ("e", "server", "s3", "s3", 1, 0, "OPEN", None),
    ]


def test_report_lists_page_value_and_remediation_in_check_order(spark, tmp_path):
    # The cookie is synthetic test data.
    responses = {
        ("GET", "/"): "HTTP/2 200\nSet-Cookie: _wpfuuid=1; Secure",
        ("HEAD", "/"): "HTTP/2 301\nServer: cdn\n\nHTTP/2 200\nServer: Apache/2.4",
        ("HEAD", "/cart/"): "HTTP/2 403",
        ("HEAD", "/checkout/"): "HTTP/2 200\nCache-Control: private",
    }
    captures = [
        (capture_id, "s1", "a", method, "a" + path, NOW, True, headers, " " * 500)
        for capture_id, ((method, path), headers) in enumerate(responses.items())
    ]
    targets = make_df(
        spark, "scan_targets", [(1, "s1", "a", None, None), (2, "s1", "b", None, None)]
    )
    tables = run_audit(
        targets, make_df(spark, "http_captures", captures), tmp_path, REPORTING
    )
    write_reports(tables, targets)

    report_header, *entries, report_footer = tables.report("s1", "a").split("\n\n")
    assert report_header == "Website audit\nTarget: a\nScan: s1"
    assert report_footer == "PASS: 4, FAIL: 7, WARN: 10\nThe site did not pass.\n"
    assert (
        "".join(entry.split("Check ")[1][0] for entry in entries) == "12333333334444445"
    )
    assert "Found: Server: cdn Server: Apache/2.4\n  HIDE_BANNER" in entries[0]
    assert (
        "Found: Set-Cookie: _wpfuuid=1; Secure\n  Missing: HttpOnly SameSite"
        in entries[1]
    )
    assert "Page: a/cart/\n  ALLOW_SCANNER" in entries[7]
    assert (
        "Page: a/checkout/\n  Found: private\n  Missing: no-store no-cache"
        in entries[8]
    )
    assert "DISABLE_TRACKING" in entries[-1] and "Secure" not in entries[-1]
    unreachable_report = tables.report("s1", "b")
    assert (
        "could not be reached" in unreachable_report
        and "Check " not in unreachable_report
    )
    with pytest.raises(LookupError):
        tables.report("s2", "a")
