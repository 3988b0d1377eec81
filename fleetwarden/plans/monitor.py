"""Setting monitor jobs: state and outbox storage, scheduled runs and panel snapshots."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwarden.functions.times import format_path_timestamp, utc_date
from fleetwarden.operators.keyed import lookup_join
from fleetwarden.operators.monitor import alerts, panel
from fleetwarden.operators.monitor.delivery import (
    Retries,
    delivery_states,
    due_messages,
)
from fleetwarden.operators.monitor.polls import (
    ALERT,
    DOMAIN_KEY,
    RESOLVED,
    latest_state,
    rejected_polls,
    valid_polls,
)
from fleetwarden.sources.fleet import SCHEMAS
from fleetwarden.sources.folders import Folder
from fleetwarden.sources.state import KeyedState
from fleetwarden.sources.store import Table
from fleetwarden.tasks import run_concurrently

POLL_COLUMNS = "seq bigint, server string, domain string, ts timestamp"
ACCEPTED_SCHEMA = f"{POLL_COLUMNS}, status string"
QUARANTINE_SCHEMA = f"{POLL_COLUMNS}, raw_value string, reject_reason string"
STATE_SCHEMA = "server string, domain string, status string, ts timestamp, seq bigint"
OUTBOX_SCHEMA = (
    "seq bigint, recipient string, alert_id string, server string, domain string, ts timestamp, "
    "action string, sender string, subject string, body string"
)
DECISIONS_SCHEMA = (
    "server string, domain string, raw_value string, prev_status string, status string, "
    "action string, run string, run_at timestamp, ts timestamp, seq bigint"
)
DELIVERY_STATES_SCHEMA = (
    "alert_id string, seq bigint, server string, domain string, recipient string, ts timestamp, "
    "action string, state string, n_attempts bigint, delivered_at timestamp, "
    "next_attempt_at timestamp, last_error string"
)
PANEL_SNAPSHOT_SCHEMA = "server string, dom_id bigint, name string, asp_dot_net string, link string, snapshot_date date"


class MonitorTables:
    """Tables in the monitor's state folder. Use a separate folder for each execution mode."""

    def __init__(self, spark: SparkSession, output: str):
        day = utc_date("ts")
        self.state = KeyedState(spark, f"{output}/state", STATE_SCHEMA, DOMAIN_KEY)
        self.accepted = KeyedState(
            spark, f"{output}/accepted", ACCEPTED_SCHEMA, ["seq"], within=day
        )
        self.quarantine = KeyedState(
            spark, f"{output}/quarantine", QUARANTINE_SCHEMA, ["seq"], within=day
        )
        self.outbox = KeyedState(
            spark, f"{output}/outbox", OUTBOX_SCHEMA, ["alert_id"], within=day
        )
        self.finished_runs = Folder(spark, f"{output}/finished_runs")
        self.decisions = Table(
            spark, f"{output}/decisions", DECISIONS_SCHEMA, partition_by="run"
        )
        self.unaddressed = Table(spark, f"{output}/unaddressed", SCHEMAS["watchlist"])


def ingest_polls(polls: DataFrame, output: str) -> MonitorTables:
    """Insert new valid polls into `accepted` and quarantine new invalid ones with a reason."""
    tables = MonitorTables(polls.sparkSession, output)
    run_concurrently(
        polls.sparkSession,
        lambda: tables.accepted.insert_new(valid_polls(polls)),
        lambda: tables.quarantine.insert_new(rejected_polls(polls)),
    )
    return tables


def update_state(polls: DataFrame, output: str) -> KeyedState:
    """Upsert each domain's latest status from a batch of polls, which may arrive out of order."""
    state = MonitorTables(polls.sparkSession, output).state
    state.upsert_newer(latest_state(polls), "ts", "seq")
    return state


def queue_messages(
    transitions: DataFrame, watchlist: DataFrame, output: str
) -> KeyedState:
    """Add messages for status transitions to the outbox, skipping any already queued."""
    outbox = MonitorTables(transitions.sparkSession, output).outbox
    outbox.insert_new(alerts.build_alert_messages(transitions, watchlist))
    return outbox


class DeliveryTables:
    """Output tables of `plan_deliveries`."""

    def __init__(self, spark: SparkSession, output: str):
        self.states = Table(spark, f"{output}/delivery_states", DELIVERY_STATES_SCHEMA)
        self.due = Table(spark, f"{output}/due_messages", OUTBOX_SCHEMA)


def plan_deliveries(
    outbox: DataFrame,
    receipts: DataFrame,
    output: str,
    as_of: datetime,
    retry_policy: Retries = Retries(),
) -> DeliveryTables:
    """Write the delivery state of each queued message and the messages now due to be sent."""
    tables = DeliveryTables(outbox.sparkSession, output)
    tables.states.replace(delivery_states(outbox, receipts, as_of, retry_policy))
    tables.due.replace(due_messages(outbox, tables.states.read()))
    return tables


def _finish_last_run(tables: MonitorTables, watchlist: DataFrame) -> None:
    """Queue messages and upsert statuses for the last recorded run, unless it already finished."""
    run = tables.decisions.last_note()
    action = F.col("action")
    if run and not tables.finished_runs.has(run):
        decisions = tables.decisions.read([run])
        transitions = decisions.filter(action.isin(ALERT, RESOLVED)).withColumn(
            "ts", F.col("run_at")
        )
        valid_decisions = decisions.filter(
            ~action.isin(alerts.REJECTED, alerts.OUTDATED)
        )
        run_concurrently(
            watchlist.sparkSession,
            lambda: tables.outbox.insert_new(
                alerts.build_alert_messages(transitions, watchlist)
            ),
            lambda: tables.state.upsert(valid_decisions),
        )
        tables.finished_runs.touch(run)


def _record_and_apply_decisions(
    tables: MonitorTables, watchlist: DataFrame, decisions: DataFrame, run: str
) -> None:
    tables.decisions.write_once(run, decisions.withColumn("run", F.lit(run)))
    _finish_last_run(tables, watchlist)


def run_monitor(
    watchlist: DataFrame,
    domains: DataFrame,
    hosting: DataFrame,
    poll_history: DataFrame,
    output: str,
    run_at: datetime,
) -> MonitorTables:
    """Run the monitor once: compare each watched setting with the stored state and queue messages.

    The first run bootstraps the state from `poll_history`. Each run completes any interrupted run
    first and records its own decisions before applying them, so no message is lost or duplicated.
    Invalid values are recorded as REJECTED and leave the state unchanged.
    """
    spark = watchlist.sparkSession
    run = format_path_timestamp(run_at)
    tables = MonitorTables(spark, output)

    def detect_and_apply_changes() -> None:
        if not tables.state.table.exists():
            tables.state.upsert(latest_state(poll_history))
        _finish_last_run(tables, watchlist)
        settings = panel.domain_settings(
            watchlist.filter(alerts.has_recipient()), domains, hosting
        )
        decisions = alerts.detect_status_changes(settings, tables.state.read(), run_at)
        _record_and_apply_decisions(tables, watchlist, decisions, run)

    missing_recipient = watchlist.filter(~alerts.has_recipient())
    run_concurrently(
        spark,
        detect_and_apply_changes,
        lambda: tables.unaddressed.replace(missing_recipient),
    )
    return tables


def panel_snapshots(spark: SparkSession, folder: str) -> Table:
    """Return the panel snapshot table in `folder`, partitioned by date."""
    return Table(
        spark,
        f"{folder}/panel_snapshots",
        PANEL_SNAPSHOT_SCHEMA,
        partition_by="snapshot_date",
    )


def snapshot_panels(
    domains: DataFrame, hosting: DataFrame, output: str, snapshot_date: date
) -> Table:
    """Join the two panel tables and overwrite only the partition for `snapshot_date`."""
    snapshots = panel_snapshots(domains.sparkSession, output)
    joined = panel.join_panel_tables(domains, hosting).withColumn(
        "snapshot_date", F.lit(snapshot_date)
    )
    snapshots.replace(joined, partitions=[snapshot_date.isoformat()])
    return snapshots


def monitor_snapshots(
    snapshot_folder: str, watchlist: DataFrame, output: str
) -> MonitorTables:
    """Run the monitor on every unprocessed snapshot, in date order.

    Each snapshot is treated as a run at midnight on its date, with the guarantees of `run_monitor`.
    A snapshot that arrives after a newer one was processed is stale: its values are recorded as
    OUTDATED and neither trigger alerts nor update the state.
    """
    snapshots = panel_snapshots(watchlist.sparkSession, snapshot_folder)
    tables = MonitorTables(watchlist.sparkSession, output)
    _finish_last_run(tables, watchlist)
    run_times = {day: datetime.fromisoformat(day) for day in snapshots.partitions()}
    processed_days = {
        day
        for day, run_at in run_times.items()
        if tables.decisions.has(format_path_timestamp(run_at))
    }
    for day in sorted(run_times.keys() - processed_days):
        settings = panel.snapshot_settings(watchlist, snapshots.read([day]))
        decisions = alerts.detect_status_changes(
            settings, tables.state.read(), run_times[day]
        )
        if day < max(processed_days, default=day):
            stale_overrides = {
                "status": F.col("prev_status"),
                "action": F.lit(alerts.OUTDATED),
            }
            decisions = decisions.withColumns(stale_overrides)
        _record_and_apply_decisions(
            tables, watchlist, decisions, format_path_timestamp(run_times[day])
        )
    return tables


def messages_by_snapshot(tables: MonitorTables) -> DataFrame:
    """Return the `monitor_snapshots` outbox with each message's snapshot date and prior status."""
    join_keys = [*DOMAIN_KEY, "ts"]
    transitions = tables.decisions.read().filter(F.col("action").isin(ALERT, RESOLVED))
    prev_statuses = transitions.select(
        *DOMAIN_KEY, F.col("run_at").alias("ts"), "prev_status"
    )
    messages = lookup_join(
        tables.outbox.read(), prev_statuses, join_keys, spread_by=["recipient"]
    )
    snapshot_date = utc_date("ts").alias("snapshot_date")
    return messages.select(
        snapshot_date,
        *DOMAIN_KEY,
        "recipient",
        "prev_status",
        "action",
        "sender",
        "subject",
    )
