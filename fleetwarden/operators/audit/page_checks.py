"""Checks for client-side cookies set by inline JavaScript, Sourcebuster and WPForms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwarden.functions.http import LINE_START, resolve_url, script_sources
from fleetwarden.functions.text import matches, contains_any_ignore_case, null_if_empty
from fleetwarden.operators.audit.checks import FAIL, PASS, WARN, Check, make_finding
from fleetwarden.operators.audit.header_checks import SECURE_FLAG_PATTERN

# These limits are part of the rule definitions.
MIN_PAGE_CHARS = 500
COOKIE_WRITES_PER_PAGE = 20
EVIDENCE_CHARS = 120
TRACKER_SCRIPT_BYTES = 100_000

# Search patterns for the rules. Matches never span a line feed.
_SPACE = r"[ \t\r\f\x0B]*+"
COOKIE_WRITE_PATTERN = rf"(?i)document\.cookie{_SPACE}=[^;<\n]{{5,150}}"
TRACKER_NAMES = ("sourcebuster", "sbjs")
TRACKER_SECURE_INIT_PATTERN = (
    rf"(?i)sbjs\.init{_SPACE}\({_SPACE}\{{[^}}\n]*secure{_SPACE}:{_SPACE}true"
)
SECURE_OPTION_PATTERN = rf"""(?i)["']secure["']{_SPACE}:{_SPACE}true"""
FORM_COOKIE = "_wpfuuid"
FORM_SCRIPT = "wpforms-tracking"
NON_CODE_PATTERN = r"src=|/\*|<!--"


def page_text() -> Column:
    """Return the body of a GET response if it has at least MIN_PAGE_CHARS characters, else null.

    Byte length is checked first to avoid counting the characters of large bodies.
    """
    is_long = (F.octet_length("body") >= 4 * MIN_PAGE_CHARS) | (
        F.length("body") >= MIN_PAGE_CHARS
    )
    return F.when((F.col("method") == "GET") & is_long, F.col("body"))


def _extract_cookie_writes() -> Column:
    writes = F.regexp_extract_all("page", F.lit(COOKIE_WRITE_PATTERN), 0)
    return null_if_empty(F.slice(writes, 1, COOKIE_WRITES_PER_PAGE))


def _evaluate_cookie_writes(writes: Column) -> Column:
    """Check each cookie write for the Secure flag.

    Matches stop at the first semicolon, so a Secure flag after it is not detected.
    """

    def evaluate_write(write: Column, position: Column) -> Column:
        severity = F.when(contains_any_ignore_case(write, "secure"), PASS).otherwise(
            FAIL
        )
        evidence = F.substring(write, 1, EVIDENCE_CHARS)
        return make_finding("js_cookie", severity, position=position, found=evidence)

    return F.transform(writes, evaluate_write)


def _enables_secure_cookies(text: Column) -> Column:
    return matches(text, TRACKER_SECURE_INIT_PATTERN) | matches(
        text, SECURE_OPTION_PATTERN
    )


def _tracker_setting(text: Column, side: int) -> list[Column]:
    """Return whether `text` enables secure cookies, and its prefix (`side` 1) or suffix (-1).

    A page and its tracker script are evaluated as if concatenated. Matches cannot contain a line
    feed or closing brace, so any match spanning the boundary lies within the page's suffix and
    the script's prefix, both cut at those characters.
    """
    edge = F.substring_index(F.substring_index(text, "\n", side), "}", side)
    return [_enables_secure_cookies(text).alias("is_secure"), edge.alias("edge")]


def _extract_tracker() -> Column:
    """Extract a page's Sourcebuster script source and settings; null if it is not mentioned."""
    src = F.get(
        F.filter(
            script_sources("page"),
            lambda src: contains_any_ignore_case(src, *TRACKER_NAMES),
        ),
        0,
    )
    facts = F.struct(src.alias("src"), *_tracker_setting(F.col("page"), -1))
    return F.when(contains_any_ignore_case("page", *TRACKER_NAMES), facts)


def _extract_tracker_script() -> Column:
    """Extract tracker settings from a capture whose URL contains a tracker name; null otherwise."""
    text = F.substring(F.col("body").cast("binary"), 1, TRACKER_SCRIPT_BYTES).cast(
        "string"
    )
    return F.when(
        contains_any_ignore_case("url", *TRACKER_NAMES),
        F.struct(*_tracker_setting(text, 1)),
    )


def tracker_script_url(page: Column) -> Column:
    """Resolve the URL of a page's tracker script; null if the page references none."""
    return resolve_url(page["src"], "target")


def evaluate_tracker(page: Column, script: Column) -> Column:
    """Check that the page, its script or a match spanning both enables secure cookies."""
    boundary_match = _enables_secure_cookies(F.concat(page["edge"], script["edge"]))
    severity = F.when(
        page["is_secure"] | script["is_secure"] | boundary_match, PASS
    ).otherwise(FAIL)
    return make_finding("sourcebuster", severity, found=tracker_script_url(page))


def _extract_form_tracking() -> Column:
    """Extract a page's strongest evidence of WPForms tracking and its severity; null if none."""

    def make_evidence(evidence: str, severity: Column | str) -> Column:
        return F.struct(
            F.lit(evidence).alias("evidence"), F.lit(severity).alias("severity")
        )

    cookie_pattern = f"{LINE_START}set-cookie:(?=.*{FORM_COOKIE})"
    is_secure = matches("raw_headers", f"{cookie_pattern}.*{SECURE_FLAG_PATTERN}")
    cookie_evidence = make_evidence("cookie", F.when(is_secure, WARN).otherwise(FAIL))
    loads_script = F.exists(
        script_sources("page"), lambda src: contains_any_ignore_case(src, FORM_SCRIPT)
    )
    in_code = matches(
        "page", f"{LINE_START}(?=.*{FORM_COOKIE})(?!.*(?:{NON_CODE_PATTERN}))"
    )
    body_evidence = F.when(loads_script, make_evidence("script", WARN)).when(
        in_code, make_evidence("inline", WARN)
    )
    return F.when(
        F.col("page").isNotNull(),
        F.when(matches("raw_headers", cookie_pattern), cookie_evidence)
        # The cookie and script names both contain "wpf", so this cheap check skips most pages.
        .when(contains_any_ignore_case("page", "wpf"), body_evidence),
    )


def evaluate_form_tracking(page: Column) -> Column:
    """Build the finding for a page with form tracking. Its severity is never PASS."""
    return make_finding("wpforms", page["severity"], found=page["evidence"])


_GET = ("GET",)

JS_COOKIES = Check(
    "cookie_writes", _extract_cookie_writes, _evaluate_cookie_writes, _GET
)
TRACKER = Check("tracker", _extract_tracker, None, _GET)
TRACKER_SCRIPT = Check("tracker_script", _extract_tracker_script, None, _GET)
FORM_TRACKING = Check("form_tracking", _extract_form_tracking, None, _GET)
