"""Check numbers and remediation advice for the audit rules."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.functions.text import translate_terms
from fleetwarden.operators.audit.checks import INFO, PASS, WARN


class AdviceRule(NamedTuple):
    """A rule's check number, remediation code and human-readable advice."""

    check_no: int
    remedy: str
    advice: str


_COOKIE_FLAGS_ADVICE = AdviceRule(
    2, "ADD_COOKIE_FLAGS", "Set the cookie with HttpOnly, Secure and SameSite."
)

ADVICE_BY_RULE = {
    "reachable": AdviceRule(
        0, "CHECK_BY_HAND", "Correct the address or bring the site up, then rescan."
    ),
    "x_powered_by": AdviceRule(
        1, "HIDE_BANNER", "Drop X-Powered-By, or turn off expose_php."
    ),
    "server": AdviceRule(
        1, "HIDE_BANNER", "Cut the Server header down to a product name, or drop it."
    ),
    "aspnet_version": AdviceRule(
        1, "HIDE_BANNER", "Turn off the ASP.NET and MVC version headers."
    ),
    "x_generator": AdviceRule(
        1, "HIDE_BANNER", "Stop the site from sending X-Generator."
    ),
    "cookie_get": _COOKIE_FLAGS_ADVICE,
    "cookie_post": _COOKIE_FLAGS_ADVICE,
    "no_cookies": AdviceRule(
        2, "CHECK_BY_HAND", "No cookie was seen. Sign in and check those you get."
    ),
    "cache_sensitive": AdviceRule(
        3,
        "SET_CACHE_CONTROL",
        "Serve this page with Cache-Control: no-store, no-cache, private.",
    ),
    "cache_public": AdviceRule(
        3,
        "SET_CACHE_CONTROL",
        "Give this page a Cache-Control header, so that no cache guesses.",
    ),
    "security_header": AdviceRule(4, "ADD_HEADER", "Send this header with every page."),
    "js_cookie": AdviceRule(
        5, "ADD_SECURE", "Make the script add Secure to the cookie that it writes."
    ),
    "sourcebuster": AdviceRule(
        5, "ADD_SECURE", "Start the tracker with its secure option, or remove it."
    ),
    "wpforms": AdviceRule(
        5,
        "DISABLE_TRACKING",
        "Switch off the form plugin's tracking, whose cookie is unprotected.",
    ),
    "no_client_cookies": AdviceRule(
        5,
        "CHECK_BY_HAND",
        "No cookie code was seen. Check in a browser what scripts store.",
    ),
}
# Overrides for rules that need different advice for a warning than for a failure.
WARNING_ADVICE_BY_RULE = {
    "server": AdviceRule(
        1, "HIDE_BANNER", "The Server header shows no version, but it is best dropped."
    ),
    "cache_sensitive": AdviceRule(
        3,
        "ALLOW_SCANNER",
        "A 403 kept the page from being judged. Admit the scanner, then rescan.",
    ),
    "wpforms": AdviceRule(
        5,
        "DISABLE_TRACKING",
        "The form plugin tracks visitors. Switch that off unless needed.",
    ),
}


def _lookup_advice_field(field: str) -> Column:
    def lookup(rules: dict[str, AdviceRule]) -> Column:
        return translate_terms(
            "rule", {name: getattr(rule, field) for name, rule in rules.items()}
        )

    return F.coalesce(
        F.when(F.col("severity") == WARN, lookup(WARNING_ADVICE_BY_RULE)),
        lookup(ADVICE_BY_RULE),
    )


def with_advice(findings: DataFrame) -> DataFrame:
    """Add `check_no`, `remedy` and `advice`. The last two are empty for PASS and INFO findings."""
    no_action = F.col("severity").isin(PASS, INFO)
    advice_cols = {
        name: F.when(no_action, "").otherwise(_lookup_advice_field(name))
        for name in ("remedy", "advice")
    }
    return findings.withColumns(
        {"check_no": _lookup_advice_field("check_no"), **advice_cols}
    )
