"""Rule profiles: which checks and site rules make up an audit."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwarden.functions.text import any_of
from fleetwarden.operators.audit import header_checks, page_checks, site_rules
from fleetwarden.operators.audit.checks import INFO, PASS, Check
from fleetwarden.operators.audit.site_rules import SiteRule


def _jvm_cached_property(build: Callable) -> property:
    """Cache a large expression per SparkContext to avoid rebuilding it for every micro-batch."""
    cached = lru_cache(maxsize=32)(lambda profile, _context: build(profile))
    return property(
        lambda profile: cached(profile, SparkContext.getOrCreate()), doc=build.__doc__
    )


@dataclass(frozen=True)
class Profile:
    """A set of checks and site rules.

    `reachable_is` is the severity for a reachable site; None disables reachability findings.
    """

    checks: tuple[Check, ...]
    site_rules: tuple[SiteRule, ...] = ()
    reachable_is: str | None = None

    @_jvm_cached_property
    def covers_capture(self) -> Column:
        """Whether any check applies to a capture."""
        return any_of([check.covers_capture() for check in self.checks])

    @_jvm_cached_property
    def covers_request(self) -> Column:
        """Whether any check applies to a planned request."""
        return any_of([check.covers_request() for check in self.checks])

    @_jvm_cached_property
    def reading(self) -> Column:
        """A struct of `capture_id` and each check's extracted facts, keyed by check name."""
        facts = [
            F.when(c.covers_capture(), c.read()).alias(c.name) for c in self.checks
        ]
        return F.struct("capture_id", *facts)

    @_jvm_cached_property
    def response_findings(self) -> Column | None:
        """All findings for a request and its `reading`; None if no check evaluates responses."""
        findings = [
            F.when(c.covers_request(), c.judge(c.facts()))
            for c in self.checks
            if c.judge
        ]
        return (
            F.concat(*[F.coalesce(part, F.array()) for part in findings])
            if findings
            else None
        )

    @_jvm_cached_property
    def tells_about_site(self) -> Column:
        """Whether a `reading` contains any facts used by the site rules."""
        return any_of(
            [c.facts().isNotNull() for rule in self.site_rules for c in rule.needs]
        )

    @_jvm_cached_property
    def first_pages(self) -> list[Column]:
        """Aggregates selecting an audit's first GET with facts, per check used by a site rule."""
        required_checks = {
            check.name: check for rule in self.site_rules for check in rule.needs
        }
        return [
            F.min_by(
                F.struct("path_ord", "method", "url", check.facts().alias("facts")),
                F.when(check.facts().isNotNull(), F.col("path_ord")),
            ).alias(name)
            for name, check in required_checks.items()
        ]

    @_jvm_cached_property
    def site_findings(self) -> Column:
        """An array of site rule results, evaluated on a row of `first_pages`."""
        return F.array(
            *[
                rule.judge(*[F.col(check.name) for check in rule.needs])
                for rule in self.site_rules
            ]
        )


STANDARD = Profile(
    checks=(
        header_checks.BANNERS,
        header_checks.COOKIES,
        header_checks.SENSITIVE_CACHE,
        header_checks.PUBLIC_CACHE,
        header_checks.SECURITY_HEADERS,
        page_checks.JS_COOKIES,
        page_checks.TRACKER,
        page_checks.TRACKER_SCRIPT,
        page_checks.FORM_TRACKING,
    ),
    site_rules=(
        site_rules.SOURCEBUSTER,
        site_rules.WPFORMS,
        site_rules.NO_COOKIES,
        site_rules.NO_CLIENT_COOKIES,
    ),
    reachable_is=PASS,
)
WINDOWS = Profile(
    checks=(
        header_checks.WINDOWS_BANNERS,
        header_checks.WINDOWS_COOKIES,
        header_checks.WINDOWS_SENSITIVE_CACHE,
        header_checks.WINDOWS_PUBLIC_CACHE,
        header_checks.SECURITY_HEADERS,
    ),
    site_rules=(site_rules.NO_COOKIES,),
    reachable_is=INFO,
)
# The standard rules, with raw Set-Cookie lines included in the findings.
REPORTING = replace(
    STANDARD,
    checks=tuple(
        header_checks.QUOTED_COOKIES if check is header_checks.COOKIES else check
        for check in STANDARD.checks
    ),
)
PROFILES = {"standard": STANDARD, "windows": WINDOWS}

# Profiles that run individual site rules and extract only the facts they need.
SOURCEBUSTER_ONLY = Profile(
    (page_checks.TRACKER, page_checks.TRACKER_SCRIPT), (site_rules.SOURCEBUSTER,)
)
WPFORMS_ONLY = Profile((page_checks.FORM_TRACKING,), (site_rules.WPFORMS,))
_GAP_RULES = (site_rules.NO_COOKIES, site_rules.NO_CLIENT_COOKIES)
GAPS_ONLY = Profile(
    tuple(replace(check, judge=None) for rule in _GAP_RULES for check in rule.needs),
    _GAP_RULES,
)
