"""Site-level rules that produce at most one finding per audit, based on the first matching page."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwarden.operators.audit import page_checks
from fleetwarden.operators.audit.checks import WARN, Check, make_finding
from fleetwarden.operators.audit.header_checks import COOKIES
from fleetwarden.operators.audit.page_checks import (
    FORM_TRACKING,
    JS_COOKIES,
    TRACKER,
    TRACKER_SCRIPT,
)


@dataclass(frozen=True)
class SiteRule:
    """A rule evaluated against a whole site.

    For each check in `needs`, `judge` receives the first GET, in path order, from which that check
    extracted facts, as a struct with `path_ord` and `facts`; null if there is none. It returns the
    result of `attach_page`, or null for no finding.
    """

    needs: tuple[Check, ...]
    judge: Callable[..., Column]


def attach_page(page: Column | None, finding: Column) -> Column:
    """Attach a page's `path_ord` and `url` to a finding. Site-wide findings use `path_ord` 0."""
    path_ord, url = (0, None) if page is None else (page["path_ord"], page["url"])
    page_fields = F.lit(path_ord).alias("path_ord"), F.lit(url).cast("string").alias(
        "url"
    )
    return F.struct(*page_fields, finding.alias("finding"))


def _evaluate_sourcebuster(page: Column) -> Column:
    finding = page_checks.evaluate_tracker(page["facts"], TRACKER_SCRIPT.facts())
    return F.when(page.isNotNull(), attach_page(page, finding))


def _evaluate_wpforms(page: Column) -> Column:
    finding = page_checks.evaluate_form_tracking(page["facts"])
    return F.when(page.isNotNull(), attach_page(page, finding))


def _warn_if_undetected(rule: str) -> Callable[..., Column]:
    def evaluate(*pages: Column) -> Column:
        is_undetected = F.coalesce(*[page["path_ord"] for page in pages]).isNull()
        return F.when(is_undetected, attach_page(None, make_finding(rule, WARN)))

    return evaluate


SOURCEBUSTER = SiteRule((TRACKER,), _evaluate_sourcebuster)
WPFORMS = SiteRule((FORM_TRACKING,), _evaluate_wpforms)
NO_COOKIES = SiteRule((COOKIES,), _warn_if_undetected("no_cookies"))
NO_CLIENT_COOKIES = SiteRule(
    (JS_COOKIES, TRACKER, FORM_TRACKING), _warn_if_undetected("no_client_cookies")
)
