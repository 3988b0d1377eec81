"""Track the delivery state of queued messages and schedule retries.

A mailer sends due messages and appends a receipt for each attempt. States are derived only from
the outbox and the receipts, so a failed or skipped message is never lost. If the mailer crashes
right after sending, the message becomes due again; the receiver can deduplicate on `alert_id`.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwarden.functions.times import timestamp_literal, to_microseconds
from fleetwarden.operators.keyed import lookup_join
from fleetwarden.operators.monitor.polls import DOMAIN_KEY

RECEIPTS_SCHEMA = "alert_id string, attempted_at timestamp, ok boolean, error string"
DELIVERED = "DELIVERED"
ABANDONED = "ABANDONED"
HELD = "HELD"
WAITING = "WAITING"
DUE = "DUE"

# Messages in a thread must be delivered in order, or a RESOLVED could arrive before its ALERT.
_THREAD_KEY = [*DOMAIN_KEY, "recipient"]
_MESSAGE_COLUMNS = ["alert_id", "seq", *_THREAD_KEY, "ts", "action"]


@dataclass(frozen=True)
class Retries:
    """Exponential backoff policy: the delay doubles from `first_pause` up to `longest_pause`."""

    first_pause: timedelta = timedelta(minutes=5)
    longest_pause: timedelta = timedelta(hours=4)
    max_attempts: int = 8

    def __post_init__(self):
        if (
            self.max_attempts < 1
            or not timedelta(0) < self.first_pause <= self.longest_pause
        ):
            raise ValueError(
                "Retries need an attempt, and pauses that are positive and in order"
            )

    def pause_micros(self, n_failures: Column) -> Column:
        """Return the backoff in microseconds after `n_failures`, which must be at least 1."""
        backoff = to_microseconds(self.first_pause) * F.pow(F.lit(2), n_failures - 1)
        return F.least(backoff, F.lit(to_microseconds(self.longest_pause))).cast("long")


def _aggregate_attempts(receipts: DataFrame, now: Column) -> DataFrame:
    attempted_at = F.col("attempted_at")
    ok = F.col("ok")
    attempts = (
        receipts.filter(attempted_at <= now)
        .groupBy("alert_id", attempted_at)
        .agg(F.bool_or(ok.eqNullSafe(True)).alias("ok"), F.max("error").alias("error"))
    )
    return attempts.groupBy("alert_id").agg(
        F.count("*").alias("n_attempts"),
        F.max(attempted_at).alias("last_attempt_at"),
        F.min(F.when(ok, attempted_at)).alias("delivered_at"),
        F.max_by("error", F.when(~ok, attempted_at)).alias("last_error"),
    )


def delivery_states(
    outbox: DataFrame,
    receipts: DataFrame,
    as_of: datetime,
    retry_policy: Retries = Retries(),
) -> DataFrame:
    """Return each queued message with a summary of its attempts and the first matching `state`.

    - DELIVERED: an attempt succeeded.
    - ABANDONED: all allowed attempts failed. It does not block later messages.
    - HELD: an earlier message for the same domain and recipient is still pending.
    - WAITING: `next_attempt_at` is in the future.
    - DUE: ready to send now. At most one message per thread is due.

    Receipts with the same ID and timestamp count as one attempt, and a null `ok` counts as a
    failure. Receipts with a null timestamp, a timestamp after `as_of` or no matching message are
    ignored. Threads are aggregated rather than sorted, so they can be any length. Message text is
    never shuffled.
    """
    now = timestamp_literal(as_of)
    n_attempts = F.col("n_attempts")
    sort_key = F.struct("ts", "seq")
    messages = outbox.select(*_MESSAGE_COLUMNS).join(
        _aggregate_attempts(receipts, now), "alert_id", "left"
    )
    messages = messages.fillna(0, ["n_attempts"])
    is_delivered = F.col("delivered_at").isNotNull()
    is_pending = ~is_delivered & (n_attempts < retry_policy.max_attempts)
    first_pending = (
        messages.filter(is_pending)
        .groupBy(*_THREAD_KEY)
        .agg(F.min(sort_key).alias("first_open"))
    )
    retry_at = F.unix_micros("last_attempt_at") + retry_policy.pause_micros(n_attempts)
    next_attempt_at = F.when(is_pending, F.timestamp_micros(retry_at))
    state = (
        F.when(is_delivered, DELIVERED)
        .when(~is_pending, ABANDONED)
        .when(sort_key > F.col("first_open"), HELD)
        .when(next_attempt_at > now, WAITING)
        .otherwise(DUE)
    )
    return lookup_join(
        messages, first_pending, _THREAD_KEY, "left", spread_by=["alert_id"]
    ).select(
        *_MESSAGE_COLUMNS,
        state.alias("state"),
        "n_attempts",
        "delivered_at",
        next_attempt_at.alias("next_attempt_at"),
        "last_error",
    )


def due_messages(outbox: DataFrame, states: DataFrame) -> DataFrame:
    """Return the full outbox rows that are due. They can be sent in any order or in parallel."""
    due = states.filter(F.col("state") == DUE)
    return outbox.join(due, "alert_id", "left_semi").select(*outbox.columns)
