"""The audit check definition and the finding schema."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwarden.operators.audit.requests import DEFAULT_PATHS

PASS = "PASS"
FAIL = "FAIL"
WARN = "WARN"
INFO = "INFO"
ERROR = "ERROR"

FINDING_SCHEMA = (
    "struct<rule: string, ord: int, severity: string, subject: string, detail: string, "
    "found: string>"
)


def make_finding(
    rule: Column | str,
    severity: Column | str,
    *,
    position: Column | int = 0,
    subject: Column | str | None = None,
    detail: Column | None = None,
    found: Column | None = None,
) -> Column:
    """Build a finding struct.

    `subject` is the item evaluated, such as a cookie, `detail` is what it is missing, and `found`
    is the text that serves as evidence.
    """
    return F.struct(
        *map(F.lit, (rule, position, severity, subject, detail, found))
    ).cast(FINDING_SCHEMA)


@dataclass(frozen=True)
class Check:
    """Defines which fields to extract from matching responses and how to evaluate them.

    `read` runs during the scan and extracts the required fields from a capture's `url`,
    `raw_headers`, `body` and `page` (the body, if it qualifies as a page). `judge` converts these
    fields to an array of findings after they are joined to their request; they are null for a
    request with no capture. A check without `judge` only provides input to a site-level rule.
    `path_ords` restricts a check to a subset of the default paths.
    """

    name: str
    read: Callable[[], Column]
    judge: Callable[[Column], Column] | None
    methods: tuple[str, ...]
    path_ords: tuple[int, ...] = ()

    def covers_request(self) -> Column:
        """Return a predicate for the planned requests that this check applies to."""
        method_ok = F.col("method").isin(*self.methods)
        return (
            method_ok & F.col("path_ord").isin(*self.path_ords)
            if self.path_ords
            else method_ok
        )

    def covers_capture(self) -> Column:
        """Return a predicate for the captures that can match one of this check's requests."""
        method_ok = F.col("method").isin(*self.methods)
        if not self.path_ords:
            return method_ok
        return method_ok & F.col("path").isin(
            *[DEFAULT_PATHS[i] for i in self.path_ords]
        )

    def facts(self) -> Column:
        """Return this check's field of the `reading` struct."""
        return F.col(f"reading.{self.name}")
