"""Audit rule tests with hand-computed expected results.

Each case is one site in a shared fleet, audited once per profile. The cookies are synthetic.
"""

from collections import Counter
from itertools import count

import pytest

from fleetwarden.operators.audit.advice import with_advice
from fleetwarden.operators.audit.findings import audit_findings
from fleetwarden.operators.audit.profiles import PROFILES
from fleetwarden.operators.audit.requests import DEFAULT_PATHS, requested_audits
from tests.support import NOW, make_df

AJAX_PATH = "/wp-admin/admin-ajax.php"
OK = "HTTP/1.1 200 OK"


def make_response(*header_lines, body=None, length=500):
    return "\r\n".join(header_lines) + "\r\n\r\n", body and body.rjust(length)


BASELINE_RESPONSES = {
    (method, path): make_response(OK)
    for method in ("GET", "HEAD")
    for path in DEFAULT_PATHS
}
BASELINE_RESPONSES["POST", AJAX_PATH] = make_response(OK)


def homepage_response(*header_lines):
    return {("HEAD", "/"): make_response(OK, *header_lines)}


def cart_response(*header_lines):
    return {("HEAD", "/cart/"): make_response(*header_lines)}


def cookie_response(cookie, path="/cart/"):
    return {("GET", path): make_response(OK, f"Set-Cookie: {cookie}", body=" ")}


def page_response(body, path="/", length=500):
    return {("GET", path): make_response(OK, body=body, length=length)}


TRACKER_SCRIPT = '<script src="/sbjs.js">'
STRICT_CACHE_CONTROL = "Cache-Control: no-store, no-cache, private"
# Case name -> (baseline response overrides, rule, path_ord, standard severities, windows severities).
CASES = {
    "server with version": (
        homepage_response("Server: Apache/2.4.51"),
        "server",
        0,
        "FAIL",
        "FAIL",
    ),
    "server by name only": (
        homepage_response("Server: nginx"),
        "server",
        0,
        "WARN",
        "WARN",
    ),
    "system inside a word": (
        homepage_response("Server: Darwin"),
        "server",
        0,
        "FAIL",
        "FAIL",
    ),
    "word of one profile": (
        homepage_response("Server: Fedora"),
        "server",
        0,
        "FAIL",
        "WARN",
    ),
    "no server": ({}, "server", 0, "PASS", "PASS"),
    "two hops": (
        homepage_response("Server: a/1.2", "", OK, "Server: a/1.2"),
        "server",
        0,
        "FAIL",
        "FAIL FAIL",
    ),
    "empty banner": (
        homepage_response("X-Powered-By:"),
        "x_powered_by",
        0,
        "FAIL",
        "FAIL",
    ),
    "banner inside a line": (
        homepage_response("Via: X-Generator: x"),
        "x_generator",
        0,
        "PASS",
        "WARN",
    ),
    "framework": (
        homepage_response("x-aspnetmvc-version: 5"),
        "aspnet_version",
        0,
        "FAIL",
        "",
    ),
    "all flags": (
        cookie_response("a=1; Secure; HttpOnly; SameSite=Lax"),
        "cookie_get",
        5,
        "PASS",
        "PASS",
    ),
    "no flags": (cookie_response("s:id=1"), "cookie_get", 5, "FAIL", "FAIL"),
    "flag in name": (
        cookie_response("secure_id=httponly; SameSite=None"),
        "cookie_get",
        5,
        "FAIL",
        "PASS",
    ),
    "cookie on home only": (cookie_response("sid=1", "/"), "no_cookies", 0, "", "WARN"),
    "cookie on post only": (
        {("POST", AJAX_PATH): make_response(OK, "Set-Cookie: a=1")},
        *("no_cookies", 0, "WARN", "WARN"),
    ),
    "strict caching": (
        cart_response(OK, STRICT_CACHE_CONTROL),
        "cache_sensitive",
        5,
        "PASS",
        "PASS",
    ),
    "first hop decides": (
        cart_response(
            "HTTP/2 302", "Cache-Control: max-age=60", "", OK, STRICT_CACHE_CONTROL
        ),
        *("cache_sensitive", 5, "FAIL", "FAIL"),
    ),
    "longer header name": (
        cart_response(OK, f"CDN-{STRICT_CACHE_CONTROL}"),
        "cache_sensitive",
        5,
        "FAIL",
        "PASS",
    ),
    "not found": (cart_response("HTTP/2 404"), "cache_sensitive", 5, "INFO", "INFO"),
    "forbidden": (cart_response("HTTP/2 403"), "cache_sensitive", 5, "WARN", "FAIL"),
    "not captured": ({("HEAD", "/cart/"): None}, "cache_sensitive", 5, "FAIL", "FAIL"),
    "no shop": (
        {("HEAD", "/shop/"): make_response("HTTP/2 404")},
        "cache_public",
        4,
        "WARN",
        "WARN",
    ),
    "report only": (
        homepage_response("Content-Security-Policy-Report-Only: x", "Referrer-Policy:"),
        *("security_header", 0, *["WARN WARN WARN WARN PASS WARN"] * 2),
    ),
    "server error": (
        {("GET", "/"): make_response("HTTP/2 500")},
        "reachable",
        0,
        "PASS",
        "INFO",
    ),
    "no answer": ({("GET", "/"): None}, "reachable", 0, "ERROR", "ERROR"),
    "flag after semicolon": (
        page_response('document.cookie="id=123; Secure"'),
        "js_cookie",
        0,
        "FAIL",
        "",
    ),
    "word in name": (
        page_response('document.cookie="secure_id=1";'),
        "js_cookie",
        0,
        "PASS",
        "",
    ),
    "short write": (
        page_response('document.cookie="a=b; Secure"'),
        "js_cookie",
        0,
        "",
        "",
    ),
    "many writes": (
        page_response('document.cookie="id=1";' * 25),
        "js_cookie",
        0,
        "FAIL " * 20,
        "",
    ),
    "short page": (
        page_response('document.cookie="id=123";', length=499),
        "js_cookie",
        0,
        "",
        "",
    ),
    "first page decides": (
        page_response("sbjs") | page_response("Sbjs.init({secure: true})", "/shop/"),
        *("sourcebuster", 0, "FAIL", ""),
    ),
    "option on next line": (
        page_response("Sbjs.init({\nsecure: true})"),
        "sourcebuster",
        0,
        "FAIL",
        "",
    ),
    "quoted option": (
        page_response("sbjs 'secure': true"),
        "sourcebuster",
        0,
        "PASS",
        "",
    ),
    "option in script": (
        page_response(TRACKER_SCRIPT)
        | page_response("sbjs.init({secure:true})", "/sbjs.js", 0),
        *("sourcebuster", 0, "PASS", ""),
    ),
    "option across seam": (
        page_response(TRACKER_SCRIPT + "sbjs.init({sec")
        | page_response("ure: true})", "/sbjs.js", 0),
        *("sourcebuster", 0, "PASS", ""),
    ),
    "option too deep": (
        page_response(TRACKER_SCRIPT)
        | page_response("'secure':true", "/sbjs.js", 100_001),
        *("sourcebuster", 0, "FAIL", ""),
    ),
    "secure form cookie": (
        cookie_response("_wpfuuid=1; Secure"),
        "wpforms",
        5,
        "WARN",
        "",
    ),
    "plain form cookie": (cookie_response("_wpfuuid=1"), "wpforms", 5, "FAIL", ""),
    "other form script": (page_response('src="/wpforms.min.js"'), "wpforms", 0, "", ""),
    "script before cookie": (
        page_response('src="/wpforms-tracking.js"') | cookie_response("_wpfuuid=1"),
        *("wpforms", 0, "WARN", ""),
    ),
    "tracker is client code": (page_response("sbjs"), "no_client_cookies", 0, "", ""),
}


@pytest.fixture(scope="module")
def findings(spark):
    ids = count()
    targets = make_df(
        spark, "scan_targets", [(next(ids), "s", name, None, None) for name in CASES]
    )
    captures = [
        (next(ids), "s", name, method, name + path, NOW, True, *response)
        for name, (overrides, *_) in CASES.items()
        for (method, path), response in (BASELINE_RESPONSES | overrides).items()
        if response
    ]
    inputs = requested_audits(targets), make_df(spark, "http_captures", captures)
    return {
        name: with_advice(audit_findings(*inputs, profile)).collect()
        for name, profile in PROFILES.items()
    }


@pytest.mark.parametrize("case", CASES)
def test_rule_severities_per_profile(findings, case):
    _, rule, path_ord, *expected = CASES[case]
    for profile, severities in zip(("standard", "windows"), expected, strict=True):
        site_findings = [f for f in findings[profile] if f.target == case]
        rule_findings = [
            f for f in site_findings if (f.rule, f.path_ord) == (rule, path_ord)
        ]
        assert [
            f.severity for f in sorted(rule_findings, key=lambda f: f.ord)
        ] == severities.split()


def test_baseline_site_severity_counts(findings):
    def count_severities(profile):
        return Counter(f.severity for f in findings[profile] if f.target == "no server")

    assert count_severities("standard") == {"PASS": 5, "FAIL": 6, "WARN": 10}
    assert count_severities("windows") == {"PASS": 3, "FAIL": 5, "WARN": 9, "INFO": 1}


def test_unreachable_site_has_one_finding(findings):
    assert [f.rule for f in findings["standard"] if f.target == "no answer"] == [
        "reachable"
    ]


@pytest.mark.parametrize(("profile", "name"), [("standard", "s:id"), ("windows", "s")])
def test_cookie_finding_reports_name_and_missing_flags(findings, profile, name):
    (finding,) = [
        f for f in findings[profile] if (f.target, f.rule) == ("no flags", "cookie_get")
    ]
    assert (finding.subject, finding.detail) == (name, "HttpOnly Secure SameSite")


def test_missing_capture_failure_has_null_capture_id(findings):
    failures = [
        f
        for f in findings["standard"]
        if (f.target, f.severity) == ("not captured", "FAIL")
    ]
    assert [f.path_ord for f in failures if f.capture_id is None] == [5]


def test_only_actionable_findings_have_advice(findings):
    assert all(
        bool(f.advice) == (f.severity not in ("PASS", "INFO"))
        for f in findings["standard"]
    )
