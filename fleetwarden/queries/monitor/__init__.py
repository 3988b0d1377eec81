"""Setting monitor queries for per-domain ASP.NET status changes and the resulting alerts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwarden.functions.times import to_utc
from fleetwarden.operators.monitor import history, panel, polls
from fleetwarden.operators.monitor.polls import DOMAIN_KEY, POLL_COLUMNS
from fleetwarden.plans.monitor import (
    queue_messages,
    run_monitor,
    snapshot_panels,
    ingest_polls,
)
from fleetwarden.sources.fleet import DEFAULT_AS_OF, Fleet
from fleetwarden.sources.scratch import scratch_folder
from fleetwarden.streaming.monitor import (
    catch_up,
    hourly_health_table,
    track_poll_health,
)


def _load_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fleet(spark, data_dir)["setting_polls"]


def setting_monitor_run(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the monitor once and return the decision and queued message count per watched domain."""
    fleet = Fleet(spark, data_dir)
    tables = run_monitor(
        fleet["watchlist"],
        fleet["panel_domains"],
        fleet["panel_hosting"],
        fleet["setting_polls"],
        scratch_folder(spark, "monitor"),
        as_of,
    )
    message_counts = (
        tables.outbox.read().groupBy(*DOMAIN_KEY).agg(F.count("*").alias("n_messages"))
    )
    decisions = tables.decisions.read().drop("run", "run_at", "ts", "seq")
    return decisions.join(message_counts, DOMAIN_KEY, "left").fillna(0, ["n_messages"])


def hosting_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the daily snapshot of both control panel tables, including unmatched rows."""
    fleet = Fleet(spark, data_dir)
    output_dir = scratch_folder(spark, "snapshot")
    snapshot_date = to_utc(as_of).date()
    snapshots = snapshot_panels(
        fleet["panel_domains"], fleet["panel_hosting"], output_dir, snapshot_date
    )
    return snapshots.read([snapshot_date.isoformat()]).drop("snapshot_date")


def domain_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watched domain's current ASP.NET setting from its control panel."""
    fleet = Fleet(spark, data_dir)
    return panel.domain_settings(
        fleet["watchlist"], fleet["panel_domains"], fleet["panel_hosting"]
    )


def setting_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return all polls, with a status if accepted or a reason if quarantined."""
    tables = ingest_polls(_load_polls(spark, data_dir), scratch_folder(spark, "polls"))
    ingested = tables.accepted.read().unionByName(
        tables.quarantine.read(), allowMissingColumns=True
    )
    return ingested.select(*POLL_COLUMNS, "status", "reject_reason")


def setting_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transition in the poll history where a setting was disabled or re-enabled."""
    return polls.setting_transitions(_load_polls(spark, data_dir))


def setting_transitions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming monitor's transitions. Unlike a batch replay, it drops late polls."""
    return catch_up(
        Fleet(spark, data_dir), scratch_folder(spark, "monitor")
    ).changes.read()


def live_setting_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each domain's last known status from the streaming monitor's state store."""
    return catch_up(Fleet(spark, data_dir), scratch_folder(spark, "monitor")).statuses()


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue one message per historical transition and recipient, and return the outbox."""
    watchlist = Fleet(spark, data_dir)["watchlist"]
    output_dir = scratch_folder(spark, "outbox")
    return queue_messages(
        setting_transitions(spark, data_dir), watchlist, output_dir
    ).read()


def alert_outbox_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming monitor's outbox, where each message is queued exactly once."""
    fleet = Fleet(spark, data_dir)
    output_dir = scratch_folder(spark, "monitor")
    return (
        catch_up(fleet, output_dir, fleet["watchlist"]).outbox.read().drop("ts", "body")
    )


def poll_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming poll health job and return its hourly counts per server."""
    output_dir = scratch_folder(spark, "health")
    track_poll_health(
        Fleet(spark, data_dir).stream("setting_polls"), output_dir
    ).awaitTermination()
    return hourly_health_table(spark, output_dir).read()


def disabled_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every period in which a domain had ASP.NET disabled, with its duration."""
    return history.disabled_periods(_load_polls(spark, data_dir))


def outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the streaming monitor's alert for each outage as immediate, delayed or missed."""
    alerts = setting_transitions_stream(spark, data_dir)
    return history.outage_alerts(_load_polls(spark, data_dir), alerts)


def poll_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find gaps of more than 30 minutes in each domain's monitoring coverage."""
    return history.poll_gaps(_load_polls(spark, data_dir), as_of)


def alert_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts by server and time to distinguish server-wide changes from isolated ones."""
    return history.alert_bursts(setting_transitions(spark, data_dir))
