"""Format findings as a report for the site owner: affected pages, failed rules and remediation."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.functions.text import replace_line_breaks
from fleetwarden.operators.audit.checks import FAIL, WARN
from fleetwarden.operators.audit.requests import AUDIT_KEY

PARAGRAPH_ORDER = ["check_no", "path_ord", "rule", "ord"]

_OPENING, _CLOSING = 0, 99


def report_entries(findings: DataFrame) -> DataFrame:
    """Filter findings enriched with advice to failures and warnings, and add a `missing` column."""
    missing = F.when(F.col("rule") == "security_header", F.col("subject")).otherwise(
        F.col("detail")
    )
    return findings.filter(F.col("severity").isin(FAIL, WARN)).withColumn(
        "missing", missing
    )


def _format_paragraph(*lines: Column | str) -> Column:
    """Join non-null lines, replacing embedded line breaks so site content cannot inject lines."""
    return F.concat_ws(
        "\n", *[replace_line_breaks(F.lit(line)) for line in lines]
    ).alias("text")


def _prefix_label(label: str, column: str) -> Column:
    return F.concat(F.lit(f"{label}: "), column)


def report_paragraphs(entries: DataFrame, totals: DataFrame) -> DataFrame:
    """Return one `text` row per paragraph of each report. Callers must sort by PARAGRAPH_ORDER."""
    header = _format_paragraph(
        "Website audit",
        _prefix_label("Target", "target"),
        _prefix_label("Scan", "scan_id"),
    )
    entry = _format_paragraph(
        F.format_string("[%s] Check %d, %s", "severity", "check_no", "rule"),
        _prefix_label("  Page", "url"),
        _prefix_label("  Found", "found"),
        _prefix_label("  Missing", "missing"),
        F.format_string("  %s: %s", "remedy", "advice"),
    )
    result = (
        F.when(
            ~F.col("reachable"),
            "The site could not be reached, so nothing was checked.",
        )
        .when(F.col("passed"), "The site passed.")
        .otherwise("The site did not pass.")
    )
    counts = F.format_string(
        "PASS: %d, FAIL: %d, WARN: %d", "n_pass", "n_fail", "n_warn"
    )
    sections = [
        entries.select(*AUDIT_KEY, *PARAGRAPH_ORDER, entry),
        totals.select(*AUDIT_KEY, F.lit(_OPENING).alias("check_no"), header),
        totals.select(
            *AUDIT_KEY,
            F.lit(_CLOSING).alias("check_no"),
            _format_paragraph(counts, result),
        ),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sections
    )
