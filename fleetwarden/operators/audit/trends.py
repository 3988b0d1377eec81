"""Track findings across scans. Unreachable audits have no check results and are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwarden.operators.audit.checks import ERROR, FAIL
from fleetwarden.operators.audit.requests import AUDIT_KEY

ISSUE_KEY = ["target", "rule"]


def failures_per_rule(findings: DataFrame) -> DataFrame:
    """Count FAIL findings per reachable audit, for each rule that appears in its findings."""
    return (
        findings.filter(F.col("severity") != ERROR)
        .groupBy(*AUDIT_KEY, "rule")
        .agg(F.count_if(F.col("severity") == FAIL).alias("n_fail"))
    )


def failures_per_audit(findings: DataFrame) -> DataFrame:
    """Return one row per reachable audit, with `failures` mapping each failed rule to its count."""
    relevant = findings.filter(
        (F.col("severity") == FAIL) | (F.col("rule") == "reachable")
    )
    failure = F.when(F.col("n_fail") > 0, F.struct("rule", "n_fail"))
    return (
        failures_per_rule(relevant)
        .groupBy(*AUDIT_KEY)
        .agg(F.map_from_entries(F.collect_list(failure)).alias("failures"))
    )


def audit_drift(findings: DataFrame) -> DataFrame:
    """Return the rules whose failure count changed since the target's previous audit."""
    scan_window = Window.partitionBy("target").orderBy("scan_id")
    previous_count = F.col("n_before")
    current_count = F.col("n_now")
    change = (
        F.when(previous_count == 0, "NEW")
        .when(current_count == 0, "FIXED")
        .when(current_count > previous_count, "WORSE")
        .otherwise("BETTER")
    )
    counts_by_rule = F.map_zip_with(
        "earlier",
        "failures",
        lambda _, old, new: F.struct(
            F.coalesce(old, F.lit(0)).alias("n_before"),
            F.coalesce(new, F.lit(0)).alias("n_now"),
        ),
    )
    return (
        failures_per_audit(findings)
        .withColumn("prev_scan_id", F.lag("scan_id").over(scan_window))
        .withColumn("earlier", F.lag("failures").over(scan_window))
        .select(
            *AUDIT_KEY,
            "prev_scan_id",
            F.explode(counts_by_rule).alias("rule", "counts")
        )
        .select("target", "scan_id", "rule", "prev_scan_id", "counts.*")
        .filter(previous_count != current_count)
        .withColumn("change", change)
    )


def failed_rules(findings: DataFrame) -> DataFrame:
    """Return each audit's failed `rules` as a sorted array, which is null if it was unreachable."""
    severity = F.col("severity")
    failed = F.sort_array(F.collect_set(F.when(severity == FAIL, F.col("rule"))))
    relevant = findings.filter((severity == FAIL) | (F.col("rule") == "reachable"))
    return relevant.groupBy(*AUDIT_KEY).agg(
        F.when(F.bool_and(severity != ERROR), failed).alias("rules")
    )


def build_issue_register(history: DataFrame) -> DataFrame:
    """Build issue register rows from the complete `failed_rules` history of the given targets."""
    scan_window = Window.partitionBy("target").orderBy("scan_id")
    is_new_failure = ~F.array_contains("earlier", F.col("rule")).eqNullSafe(True)
    closed_scan = F.max_by("next_scan", "scan_id")
    return (
        history.filter(F.col("rules").isNotNull())
        .withColumn("earlier", F.lag("rules").over(scan_window))
        .withColumn("next_scan", F.lead("scan_id").over(scan_window))
        .withColumn("rule", F.explode("rules"))
        .groupBy(*ISSUE_KEY)
        .agg(
            F.min("scan_id").alias("first_scan"),
            F.max("scan_id").alias("last_scan"),
            F.count("*").alias("n_scans"),
            (F.count_if(is_new_failure) - 1).alias("n_reopened"),
            F.when(closed_scan.isNull(), "OPEN").otherwise("CLOSED").alias("status"),
            closed_scan.alias("closed_scan"),
        )
    )
