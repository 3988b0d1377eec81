"""Incremental compliance totals over a stream of captured HTTP responses."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetwarden.operators.audit.findings import (
    compliance_summary,
    evaluate_audits,
    extract_capture_facts,
    uncaptured_audit_summary,
)
from fleetwarden.operators.audit.profiles import STANDARD, Profile
from fleetwarden.operators.audit.requests import (
    AUDIT_KEY,
    REQUEST_KEY,
    requested_audits,
    with_reachability,
)
from fleetwarden.operators.keyed import lookup_join
from fleetwarden.plans.audit import TOTALS_SCHEMA
from fleetwarden.sources.scratch import cached
from fleetwarden.sources.state import KeyedState
from fleetwarden.streaming.runner import start_stream


def live_totals_table(spark: SparkSession, output: str) -> KeyedState:
    """Return the totals state table maintained by `track_compliance`."""
    return KeyedState(
        spark, f"{output}/live_totals", TOTALS_SCHEMA, AUDIT_KEY, within="scan_id"
    )


def track_compliance(
    captures: DataFrame,
    targets: DataFrame,
    output: str,
    profile: Profile = STANDARD,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Maintain per-audit totals, tolerating out-of-order, late and duplicate captures.

    Each capture is parsed once on arrival, and only the extracted facts are stored. Each
    micro-batch recomputes totals from those facts for the affected audits only. `targets` is
    snapshotted at startup, which is also when new audits get their initial totals.
    """
    spark = targets.sparkSession
    totals = live_totals_table(spark, output)
    requested = requested_audits(targets)

    def create_state(name: str, df: DataFrame, key: list[str]) -> KeyedState:
        path = f"{output}/{name}"
        return KeyedState(
            spark, path, df.schema, key, bucket_by=AUDIT_KEY, within="scan_id"
        )

    audit_state = create_state("audits", requested, AUDIT_KEY)
    fact_state = create_state(
        "readings", extract_capture_facts(captures, profile), REQUEST_KEY
    )

    def compute_totals(audits: DataFrame) -> DataFrame:
        if not fact_state.table.exists():
            return uncaptured_audit_summary(audits)
        facts = fact_state.read_around(audits)
        matched = lookup_join(
            facts, audits.select(*AUDIT_KEY), AUDIT_KEY, spread_by=["capture_id"]
        )
        findings = evaluate_audits(with_reachability(audits, facts), matched, profile)
        return compliance_summary(findings)

    def process_batch(batch: DataFrame) -> None:
        fact_state.upsert_newer(extract_capture_facts(batch, profile), "capture_id")
        with cached(batch.select(*AUDIT_KEY).distinct()) as keys:
            with cached(
                audit_state.read_around(keys).join(keys, AUDIT_KEY)
            ) as affected_audits:
                totals.upsert(compute_totals(affected_audits))

    audit_state.upsert(requested)
    new_audits = requested.join(totals.read_around(requested), AUDIT_KEY, "left_anti")
    if not new_audits.isEmpty():
        totals.upsert(compute_totals(new_audits))
    return start_stream(captures, output, process_batch, trigger_interval)
