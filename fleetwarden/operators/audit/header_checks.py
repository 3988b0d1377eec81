"""Checks for server banners, cookie flags, caching and security headers.

Headers from every hop of a redirect chain are included. A missing response is treated as a
response with no headers.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwarden.functions.http import (
    LINE_START,
    final_status,
    header_lines,
    header_value,
)
from fleetwarden.functions.text import (
    first_match,
    lines,
    matches,
    contains_any_ignore_case,
    failed_condition_names,
    trim_blanks,
)
from fleetwarden.operators.audit.checks import (
    FAIL,
    INFO,
    PASS,
    WARN,
    Check,
    make_finding,
)
from fleetwarden.operators.audit.requests import (
    ACCOUNT,
    ADMIN,
    CART,
    CHECKOUT,
    HOME,
    LOGIN,
    PUBLIC_PATH_ORDS,
    SENSITIVE_PATH_ORDS,
)

# Patterns that detect version or operating system disclosure in a Server header.
SERVER_DETAILS_PATTERN = r"[0-9]\.[0-9]|ubuntu|debian|centos|fedora|win|microsoft|php"
WINDOWS_SERVER_DETAILS_PATTERN = r"[0-9]\.[0-9]|ubuntu|debian|centos|win|microsoft"
# Patterns that match the Secure flag in a Set-Cookie line.
SECURE_FLAG_PATTERN = "(?i); *secure"
WINDOWS_SECURE_FLAG_PATTERN = "(?i)secure"
# Cache-Control directives required on sensitive pages.
NO_CACHE_DIRECTIVES = ("no-store", "no-cache", "private")
# Security headers expected on the home page.
SECURITY_HEADER_NAMES = (
    "x-frame-options",
    "x-content-type-options",
    "strict-transport-security",
    "content-security-policy",
    "referrer-policy",
    "permissions-policy",
)


def _get_header(*names: str) -> Column:
    return header_value("raw_headers", *names)


def _find_header_line(name: str) -> Column:
    """Return the first full line that contains `<name>:` at any position."""
    return first_match("raw_headers", rf"{LINE_START}(?=.*{name}:)(.*?)\r?$")


def _extract_matching_lines(
    pattern: str, extract: Callable[[Column], list[Column]]
) -> Column:
    """Extract `line_no` and fields from each header line starting with `pattern`; null if none."""

    def parse_line(line: Column, line_no: Column) -> Column:
        is_match = line.rlike(rf"(?id)\A{pattern}")
        return F.when(is_match, F.struct(line_no.alias("line_no"), *extract(line)))

    parsed_lines = F.array_compact(F.transform(lines("raw_headers"), parse_line))
    return F.when(matches("raw_headers", LINE_START + pattern), parsed_lines)


def _expect_header_absent(rule: str, value: Column, severity: Column | str) -> Column:
    return make_finding(
        rule, F.when(value.isNull(), PASS).otherwise(severity), found=value
    )


def _expect_header_present(rule: str, value: Column, **fields: int | str) -> Column:
    return make_finding(
        rule, F.when(value.isNull(), WARN).otherwise(PASS), found=value, **fields
    )


def _pass_unless_missing(missing: Column) -> Column:
    return F.when(missing == "", PASS).otherwise(FAIL)


def _extract_banners() -> Column:
    get_lines = partial(header_lines, "raw_headers")
    return F.struct(
        get_lines("x-powered-by").alias("powered_by"),
        get_lines("server").alias("server"),
        matches(
            "raw_headers", f"{LINE_START}server:.*?(?:{SERVER_DETAILS_PATTERN})"
        ).alias("is_detailed"),
        get_lines("x-aspnet-version", "x-aspnetmvc-version").alias("aspnet"),
        get_lines("x-generator").alias("generator"),
    )


def _evaluate_banners(seen: Column) -> Column:
    return F.array(
        _expect_header_absent("x_powered_by", seen["powered_by"], FAIL),
        _expect_header_absent(
            "server", seen["server"], F.when(seen["is_detailed"], FAIL).otherwise(WARN)
        ),
        _expect_header_absent("aspnet_version", seen["aspnet"], FAIL),
        _expect_header_absent("x_generator", seen["generator"], WARN),
    )


def _extract_windows_banners() -> Column:
    disclosure_pattern = f"server:.*?(?:{WINDOWS_SERVER_DETAILS_PATTERN})"
    return F.struct(
        _find_header_line("x-powered-by").alias("powered_by"),
        _get_header("server").alias("server"),
        _extract_matching_lines(
            disclosure_pattern, lambda line: [line.alias("line")]
        ).alias("detailed"),
        _find_header_line("x-generator").alias("generator"),
    )


def _evaluate_windows_banners(seen: Column) -> Column:
    disclosures = F.transform(
        seen["detailed"],
        lambda match: make_finding(
            "server", FAIL, position=match["line_no"], found=match["line"]
        ),
    )
    server_findings = F.coalesce(
        disclosures, F.array(_expect_header_absent("server", seen["server"], WARN))
    )
    other_findings = F.array(
        _expect_header_absent("x_powered_by", seen["powered_by"], FAIL),
        _expect_header_absent("x_generator", seen["generator"], WARN),
    )
    return F.concat(server_findings, other_findings)


def _cookie_name(value: Column) -> Column:
    return F.substring_index(trim_blanks(value), "=", 1)


def _windows_cookie_name(value: Column) -> Column:
    """Extract the cookie name, treating colons and spaces as delimiters in addition to `=`."""
    return F.regexp_extract(value, "[: ]*([^=: ]*)", 1)


def _extract_cookies(
    name_of: Callable[[Column], Column], secure_flag: str, quote_lines: bool = False
) -> Column:
    """Extract each cookie's name and missing flags.

    The raw line may contain a session key and is included only if `quote_lines` is set.
    """

    def parse_cookie(line: Column) -> list[Column]:
        name = name_of(F.substr(line, F.instr(line, ":") + 1))
        flags = {
            "HttpOnly": contains_any_ignore_case(line, "httponly"),
            "Secure": line.rlike(secure_flag),
            "SameSite": contains_any_ignore_case(line, "samesite"),
        }
        raw_line = line if quote_lines else F.lit(None).cast("string")
        return [
            name.alias("name"),
            failed_condition_names(flags).alias("missing"),
            raw_line.alias("line"),
        ]

    return _extract_matching_lines("set-cookie:", parse_cookie)


def _evaluate_cookies(cookies: Column) -> Column:
    def evaluate_cookie(cookie: Column) -> Column:
        return make_finding(
            F.when(F.col("method") == "POST", "cookie_post").otherwise("cookie_get"),
            _pass_unless_missing(cookie["missing"]),
            position=cookie["line_no"],
            subject=cookie["name"],
            detail=cookie["missing"],
            found=cookie["line"],
        )

    return F.transform(cookies, evaluate_cookie)


def _extract_sensitive_cache() -> Column:
    status = final_status("raw_headers")
    policy = _get_header("cache-control")
    return F.struct(status.alias("status"), policy.alias("policy"))


def _extract_windows_sensitive_cache() -> Column:
    """Extract the cache policy and status: 404 if a line has both `404` and `HTTP`, else null."""
    status = F.when(matches("raw_headers", "(?dm)^(?=.*404).*HTTP"), 404)
    return F.struct(
        status.alias("status"), _find_header_line("cache-control").alias("policy")
    )


def _evaluate_sensitive_cache(seen: Column) -> Column:
    severity_override = F.when(seen["status"] == 404, INFO).when(
        seen["status"] == 403, WARN
    )
    missing = failed_condition_names(
        {
            name: contains_any_ignore_case(seen["policy"], name)
            for name in NO_CACHE_DIRECTIVES
        }
    )
    severity = F.coalesce(severity_override, _pass_unless_missing(missing))
    detail = F.when(severity_override.isNull(), missing)
    return F.array(
        make_finding("cache_sensitive", severity, detail=detail, found=seen["policy"])
    )


def _evaluate_public_cache(policy: Column) -> Column:
    return F.array(_expect_header_present("cache_public", policy))


def _extract_security_headers() -> Column:
    return F.array(*map(_get_header, SECURITY_HEADER_NAMES))


def _evaluate_security_headers(values: Column) -> Column:
    return F.array(
        *[
            _expect_header_present(
                "security_header",
                F.get(values, position),
                position=position,
                subject=name,
            )
            for position, name in enumerate(SECURITY_HEADER_NAMES)
        ]
    )


_HEAD = ("HEAD",)

BANNERS = Check("banners", _extract_banners, _evaluate_banners, _HEAD, (HOME,))
COOKIES = Check(
    "cookies",
    partial(_extract_cookies, _cookie_name, SECURE_FLAG_PATTERN),
    _evaluate_cookies,
    ("GET", "POST"),
)
SENSITIVE_CACHE = Check(
    "sensitive_cache",
    _extract_sensitive_cache,
    _evaluate_sensitive_cache,
    _HEAD,
    SENSITIVE_PATH_ORDS,
)
PUBLIC_CACHE = Check(
    "public_cache",
    partial(_get_header, "cache-control"),
    _evaluate_public_cache,
    _HEAD,
    PUBLIC_PATH_ORDS,
)
SECURITY_HEADERS = Check(
    "security_headers",
    _extract_security_headers,
    _evaluate_security_headers,
    _HEAD,
    (HOME,),
)

QUOTED_COOKIES = replace(COOKIES, read=partial(COOKIES.read, quote_lines=True))

WINDOWS_BANNERS = replace(
    BANNERS, read=_extract_windows_banners, judge=_evaluate_windows_banners
)
WINDOWS_COOKIES = replace(
    COOKIES,
    read=partial(_extract_cookies, _windows_cookie_name, WINDOWS_SECURE_FLAG_PATTERN),
    methods=("GET",),
    path_ords=(LOGIN, CART, CHECKOUT, ACCOUNT),
)
WINDOWS_SENSITIVE_CACHE = replace(
    SENSITIVE_CACHE,
    read=_extract_windows_sensitive_cache,
    path_ords=(LOGIN, ADMIN, CART, CHECKOUT, ACCOUNT),
)
WINDOWS_PUBLIC_CACHE = replace(
    PUBLIC_CACHE, read=partial(_find_header_line, "cache-control")
)
