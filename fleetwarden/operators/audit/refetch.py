"""Identify audit requests with no response and count the findings they affect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwarden.operators.audit.checks import FAIL, PASS, WARN
from fleetwarden.operators.audit.findings import evaluate_audits, extract_capture_facts
from fleetwarden.operators.audit.profiles import STANDARD, Profile
from fleetwarden.operators.audit.requests import (
    AUDIT_KEY,
    REQUEST_KEY,
    planned_requests,
    with_reachability,
)
from fleetwarden.sources.scratch import materialize

_SEVERITY_BY_COUNT_COLUMN = {"n_pass": PASS, "n_fail": FAIL, "n_warn": WARN}


def _failed_or_missing_requests(audits: DataFrame, captures: DataFrame) -> DataFrame:
    fetches = captures.select(*REQUEST_KEY, "capture_id", "ok").distinct()
    attempts = fetches.groupBy(*REQUEST_KEY).agg(
        F.max_by("ok", "capture_id").alias("ok"),
        F.count("*").alias("n_attempts"),
        F.max(F.when(F.col("ok"), F.col("capture_id"))).alias("last_ok_capture_id"),
    )
    reason = F.when(F.col("ok").isNull(), "NOT_FETCHED").when(~F.col("ok"), "FAILED")
    requests = planned_requests(audits).join(attempts, REQUEST_KEY, "left")
    return requests.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def refetch_plan(
    audits: DataFrame, captures: DataFrame, profile: Profile = STANDARD
) -> DataFrame:
    """Return one row per planned request that was never fetched or whose latest fetch failed.

    Header checks treat a missing response as having no headers. `n_pass`, `n_fail` and `n_warn`
    count the resulting findings, which a refetch may change. Page bodies are not read.
    """
    missing = materialize(_failed_or_missing_requests(audits, captures), "unanswered")
    affected = with_reachability(audits.join(missing, AUDIT_KEY, "left_semi"), captures)
    head_profile = Profile(
        tuple(check for check in profile.checks if "HEAD" in check.methods)
    )
    failed_facts = extract_capture_facts(captures.filter(~F.col("ok")), head_profile)
    findings = evaluate_audits(affected, failed_facts, head_profile)
    totals = findings.groupBy(
        *AUDIT_KEY, F.lit("HEAD").alias("method"), "path_ord"
    ).agg(
        *[
            F.count_if(F.col("severity") == level).alias(name)
            for name, level in _SEVERITY_BY_COUNT_COLUMN.items()
        ]
    )
    join_key = [*AUDIT_KEY, "method", "path_ord"]
    fetch_columns = ["n_attempts", "last_ok_capture_id"]
    return (
        missing.join(affected.select(*AUDIT_KEY, "reachable"), AUDIT_KEY)
        .join(totals, join_key, "left")
        .select(
            *join_key,
            "url",
            "reason",
            "reachable",
            *fetch_columns,
            *_SEVERITY_BY_COUNT_COLUMN
        )
        .fillna(0, ["n_attempts", *_SEVERITY_BY_COUNT_COLUMN])
    )
