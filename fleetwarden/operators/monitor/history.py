"""Analyze poll history for outages, polling gaps, alert bursts and hourly health."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwarden.functions.times import (
    HOUR,
    SECOND,
    timestamp_literal,
    to_microseconds,
    time_bucket_start,
    time_bucket,
    whole_units_between,
)
from fleetwarden.operators.keyed import lookup_join
from fleetwarden.operators.monitor.polls import (
    ALERT,
    DISABLED,
    DOMAIN_KEY,
    ENABLED,
    POLL_COLUMNS,
    TIMELINE,
    rejected_polls,
    valid_polls,
    validate_polls,
)

POLL_INTERVAL = timedelta(minutes=15)


def _disabled_polls(polls: DataFrame) -> DataFrame:
    """Return each disabled poll with the `end` of its period, which is the next enabled poll."""
    enabled_at = F.when(F.col("status") == ENABLED, F.struct("ts", "seq"))
    chunked = TIMELINE.cut(valid_polls(polls))
    with_end = TIMELINE.running(chunked, "end", "min", enabled_at, backwards=True)
    return with_end.filter(F.col("status") == DISABLED)


def _aggregate_periods(disabled: DataFrame, **measures: Column) -> DataFrame:
    periods = disabled.groupBy(*DOMAIN_KEY, "end").agg(
        F.min(F.struct("ts", "seq")).alias("start"),
        F.count("*").alias("n_polls"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    return periods.select(
        F.col("start.seq").alias("start_seq"),
        *DOMAIN_KEY,
        F.col("start.ts").alias("started_at"),
        F.col("end.ts").alias("ended_at"),
        "n_polls",
        *measures,
    )


def disabled_periods(polls: DataFrame) -> DataFrame:
    """Group consecutive disabled polls into periods, keyed by their next enabled poll."""
    periods = _aggregate_periods(_disabled_polls(polls), last_ts=F.max("ts"))
    seconds = whole_units_between(
        "started_at", F.coalesce("ended_at", "last_ts"), SECOND
    )
    return periods.withColumn("seconds", seconds).drop("last_ts")


def outage_alerts(polls: DataFrame, transitions: DataFrame) -> DataFrame:
    """Match each disabled period to its first ALERT in the live monitor's `transitions`.

    This measures the impact of the live monitor dropping late polls. The `outcome` is AT_ONCE if
    the period's first poll raised the alert, and DELAYED if a later one did. It is NOT_RAISED if
    all of its polls were late, or if the end of the previous period arrived late and the monitor
    treated the two periods as one.
    """
    alerts = (
        transitions.filter(F.col("action") == ALERT).select("seq", "action").distinct()
    )
    first_alert = F.min(F.when(F.col("action") == ALERT, F.struct("ts", "seq")))
    periods = _aggregate_periods(
        _disabled_polls(polls).join(alerts, "seq", "left"), alert=first_alert
    )
    outcome = (
        F.when(F.col("alert").isNull(), "NOT_RAISED")
        .when(F.col("alert.seq") == F.col("start_seq"), "AT_ONCE")
        .otherwise("DELAYED")
    )
    derived_columns = {
        "outcome": outcome,
        "alerted_at": F.col("alert.ts"),
        "delay_seconds": whole_units_between("started_at", "alert.ts", SECOND),
    }
    return periods.withColumns(derived_columns).drop("alert")


def poll_gaps(
    polls: DataFrame, as_of: datetime, gap_threshold: timedelta = 2 * POLL_INTERVAL
) -> DataFrame:
    """Find gaps in each domain's valid polls that exceed the threshold, with rejected poll counts.

    No such gap fits in a time bucket of width `gap_threshold`, so each bucket is pre-aggregated to
    the time span of its valid polls and the rejected counts on either side. The per-domain windows
    then process only a few rows per bucket, regardless of polling frequency.
    """
    bucket_key = [*DOMAIN_KEY, "slice"]
    bucket_id = time_bucket("ts", gap_threshold)
    now = timestamp_literal(as_of)
    ts = F.col("ts")
    spans = (
        validate_polls(polls)
        .filter(F.col("status").isNotNull())
        .groupBy(*DOMAIN_KEY, bucket_id.alias("slice"))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    rejected = rejected_polls(polls).withColumn("slice", bucket_id)
    rejected_counts = (
        rejected.join(spans, bucket_key, "left")
        .filter(
            F.col("first_ts").isNull()
            | ~ts.between(F.col("first_ts"), F.col("last_ts"))
        )
        .groupBy(*bucket_key, (ts < F.col("first_ts")).alias("precedes"))
        .agg(
            F.min("ts").alias("at"),
            F.count("*").alias("n"),
            F.count_if(ts < now).alias("n_past"),
        )
    )
    domain_window = Window.partitionBy(*DOMAIN_KEY)
    running_window = domain_window.orderBy("at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    candidate_gaps = (
        spans.withColumn("at", F.col("first_ts"))
        .unionByName(rejected_counts, allowMissingColumns=True)
        .withColumn("gap_start", F.max("last_ts").over(running_window))
        .filter(F.col("gap_start").isNotNull())
        .groupBy(*DOMAIN_KEY, "gap_start")
        .agg(
            F.min("at").alias("at"),
            F.sum("n").alias("n"),
            F.sum("n_past").alias("n_past"),
        )
        .withColumn("gap_end", F.lead("at").over(domain_window.orderBy("gap_start")))
    )
    effective_end = F.coalesce("gap_end", now)
    n_rejected = F.when(F.col("gap_end").isNull(), F.col("n_past")).otherwise(
        F.col("n")
    )
    is_gap = F.unix_micros(effective_end) - F.unix_micros(
        "gap_start"
    ) > to_microseconds(gap_threshold)
    return candidate_gaps.filter(is_gap).select(
        *DOMAIN_KEY,
        "gap_start",
        "gap_end",
        whole_units_between("gap_start", effective_end, SECOND).alias("seconds"),
        F.coalesce(n_rejected, F.lit(0)).alias("n_rejected"),
    )


def alert_bursts(
    transitions: DataFrame, max_gap: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Sessionize each server's alerts into bursts with at most `max_gap` between adjacent alerts.

    A session window would sort all of a server's alerts in one task. Alerts in a time bucket of
    width `max_gap` always belong to the same burst, so only the buckets are sessionized per server.
    """
    bucket_key = ["server", "slice"]
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    alerts = transitions.filter(F.col("action") == ALERT).select(
        *DOMAIN_KEY,
        time_bucket("ts", max_gap).alias("slice"),
        F.col("ts").alias("started_at"),
        F.col("ts").alias("ended_at"),
    )
    server_window = Window.partitionBy("server").orderBy("slice")
    gap_micros = F.unix_micros("started_at") - F.unix_micros(
        F.lag("ended_at").over(server_window)
    )
    bursts = (
        alerts.groupBy(*bucket_key)
        .agg(*time_bounds)
        .withColumn("is_new", gap_micros > to_microseconds(max_gap))
        .select(*bucket_key, F.count_if("is_new").over(server_window).alias("burst"))
    )
    return (
        lookup_join(alerts, bursts, bucket_key, spread_by=["domain", "started_at"])
        .groupBy("server", "burst")
        .agg(
            *time_bounds,
            F.count("*").alias("n_alerts"),
            F.count_distinct("domain").alias("n_domains"),
        )
        .drop("burst")
    )


def hourly_health(polls: DataFrame) -> DataFrame:
    """Count polls, rejected values, domains and disabled domains per server and UTC hour."""
    per_domain = (
        validate_polls(polls)
        .select(*POLL_COLUMNS, "status")
        .distinct()
        .groupBy(*DOMAIN_KEY, time_bucket_start("ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_polls"),
            F.count_if(F.col("status").isNull()).alias("n_rejected"),
            F.bool_or(F.col("status") == DISABLED).alias("was_disabled"),
        )
    )
    return per_domain.groupBy("server", "hour_start").agg(
        F.sum("n_polls").alias("n_polls"),
        F.sum("n_rejected").alias("n_rejected"),
        F.count("*").alias("n_domains"),
        F.count_if("was_disabled").alias("n_disabled_domains"),
    )
