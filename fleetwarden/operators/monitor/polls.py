"""Validate polls and derive each domain's state and the transitions that trigger notifications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.operators.keyed import latest_per_key
from fleetwarden.operators.ordered import ChunkedOrder

DOMAIN_KEY = ["server", "domain"]
POLL_COLUMNS = ["seq", *DOMAIN_KEY, "ts"]
TRANSITION_COLUMNS = [*POLL_COLUMNS, "prev_status", "status", "action"]

ENABLED = "enabled"
DISABLED = "disabled"
UNKNOWN = "unknown"
ALERT, RESOLVED = "ALERT", "RESOLVED"

# Orders each domain's polls by event time, in chunks so that no task sorts a full history.
TIMELINE = ChunkedOrder(DOMAIN_KEY, ["ts", "seq"], chunk="chunk")


def parse_status(raw_value: Column) -> Column:
    """Parse `true` as enabled and `false` as disabled (ASCII case-insensitive), otherwise null."""
    return F.when(raw_value.rlike(r"(?i)\Atrue\z"), ENABLED).when(
        raw_value.rlike(r"(?i)\Afalse\z"), DISABLED
    )


def transition_action(prev_status: Column, status: Column) -> Column:
    """Return ALERT when a domain becomes disabled, RESOLVED when re-enabled, otherwise null."""
    was_disabled = prev_status == DISABLED
    return F.when((status == DISABLED) & ~was_disabled, ALERT).when(
        (status == ENABLED) & was_disabled, RESOLVED
    )


def validate_polls(polls: DataFrame) -> DataFrame:
    """Add a `status` to valid polls and a `reject_reason` to invalid ones."""
    reason = F.when(F.col("raw_value") != "", "unexpected").otherwise("missing")
    return polls.withColumn("status", parse_status(F.col("raw_value"))).withColumn(
        "reject_reason", F.when(F.col("status").isNull(), reason)
    )


def _with_status(polls: DataFrame) -> DataFrame:
    return (
        validate_polls(polls)
        .filter(F.col("status").isNotNull())
        .select(*POLL_COLUMNS, "status")
    )


def valid_polls(polls: DataFrame) -> DataFrame:
    """Return deduplicated polls with a valid status. Only these polls affect state."""
    return _with_status(polls).distinct()


def rejected_polls(polls: DataFrame) -> DataFrame:
    """Return deduplicated invalid polls with their raw value and rejection reason."""
    rejected = validate_polls(polls).filter(F.col("status").isNull())
    return rejected.select(*POLL_COLUMNS, "raw_value", "reject_reason").distinct()


def latest_state(polls: DataFrame) -> DataFrame:
    """Return the latest valid poll for each domain."""
    return latest_per_key(_with_status(polls), DOMAIN_KEY, "ts", "seq").select(
        *DOMAIN_KEY, "status", "ts", "seq"
    )


def setting_transitions(polls: DataFrame) -> DataFrame:
    """Return every ALERT and RESOLVED by replaying all polls, even late ones, by event time."""
    return (
        TIMELINE.changes(TIMELINE.cut(valid_polls(polls)), "status", "prev_status")
        .fillna({"prev_status": UNKNOWN})
        .withColumn("action", transition_action(F.col("prev_status"), F.col("status")))
        .filter(F.col("action").isNotNull())
        .select(*TRANSITION_COLUMNS)
    )
