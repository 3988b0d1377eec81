"""Structured Streaming jobs for the setting monitor.

One query derives status changes from polls and a second builds alert messages from those changes,
each with its own checkpoint. Stopping between saving a domain's state and queueing its message
therefore loses no data, and the watchlist can change without affecting that state.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwarden.functions.times import HOUR, time_bucket_start, time_bucket, utc_date
from fleetwarden.operators.keyed import MANY_SALTS, lookup_join
from fleetwarden.operators.monitor.alerts import build_alert_messages
from fleetwarden.operators.monitor.history import hourly_health
from fleetwarden.operators.monitor.live import (
    POLLS_PER_BATCH,
    exclude_backlog,
    select_backlog,
    find_hot_domains,
    split_into_batches,
    live_transitions,
    stored_statuses,
)
from fleetwarden.operators.monitor.polls import validate_polls
from fleetwarden.plans.monitor import (
    OUTBOX_SCHEMA,
    POLL_COLUMNS,
    QUARANTINE_SCHEMA,
    STATE_SCHEMA,
    MonitorTables,
)
from fleetwarden.sources.fleet import SCHEMAS, Fleet
from fleetwarden.sources.folders import Folder
from fleetwarden.sources.scratch import scratch_folder
from fleetwarden.sources.state import KeyedState
from fleetwarden.sources.store import empty_dataframe
from fleetwarden.streaming.runner import ParquetSink, Streams, start_stream

CHANGES_SCHEMA = f"{POLL_COLUMNS}, prev_status string, status string, action string"
HOURLY_HEALTH_SCHEMA = (
    "server string, hour_start timestamp, n_polls bigint, n_rejected bigint, n_domains bigint, "
    "n_disabled_domains bigint"
)


class LiveMonitor:
    """The streaming monitor's sinks, stored under its output folder."""

    def __init__(self, spark: SparkSession, output: str):
        self.changes = ParquetSink(spark, f"{output}/changes", CHANGES_SCHEMA)
        self.outbox = ParquetSink(spark, f"{output}/outbox", OUTBOX_SCHEMA)
        self.rejected = ParquetSink(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)

    def statuses(self) -> DataFrame:
        """Return each domain's latest status as of the last committed batch."""
        state = self.changes.state()
        return (
            empty_dataframe(self.changes.spark, STATE_SCHEMA)
            if state is None
            else stored_statuses(state)
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid polls, deduplicated across redeliveries."""
        return self.rejected.read().distinct()


def queued_messages(spark: SparkSession, output: str) -> DataFrame:
    """Read the outbox in a monitor's output folder, whether written by streaming or batch jobs."""
    is_streaming = Folder(spark, output).has("outbox/_spark_metadata")
    return (LiveMonitor if is_streaming else MonitorTables)(spark, output).outbox.read()


def monitor_polls(
    polls: DataFrame,
    output: str,
    watchlist: DataFrame | None = None,
    every: timedelta | None = None,
) -> Streams:
    """Append ALERT and RESOLVED changes, plus their messages and invalid polls given a watchlist.

    Polls must arrive in `seq` order; duplicates are safe. A task holds all of a domain's new polls
    in a batch, so process a large backlog with `catch_up` first. The watchlist is fixed at startup;
    restart the streams to pick up a new one.
    """
    sinks = LiveMonitor(polls.sparkSession, output)
    changes_query = sinks.changes.fill_from(live_transitions(polls), every)
    if watchlist is None:
        return Streams(changes_query)
    if every is None:
        changes_query.awaitTermination()
    messages = build_alert_messages(sinks.changes.stream(), watchlist)
    invalid_polls = validate_polls(polls).filter(F.col("status").isNull())
    return Streams(
        changes_query,
        sinks.outbox.fill_from(messages, every),
        sinks.rejected.fill_from(invalid_polls, every),
    )


def catch_up(
    fleet: Fleet,
    output: str,
    watchlist: DataFrame | None = None,
    polls_per_batch: int = POLLS_PER_BATCH,
) -> LiveMonitor:
    """Backfill all of a fleet's stored polls through `monitor_polls`, regardless of storage order.

    Hot domains, those with more than `polls_per_batch` new polls, are processed first in `seq`
    ranges so that no task exceeds that limit for one domain. The remaining polls then run as a
    single batch. After a restart, each domain resumes from its own stored status.
    """
    spark, table_name = fleet.spark, "setting_polls"
    monitor = LiveMonitor(spark, output)
    stored_polls = fleet[table_name]
    stream = fleet.stream(table_name)
    if hot_domains := find_hot_domains(
        stored_polls, monitor.statuses(), polls_per_batch
    ):
        backlog = select_backlog(stored_polls, hot_domains)
        stream = exclude_backlog(stream, hot_domains)
        staging = Fleet(spark, scratch_folder(spark, "poll-inbox"))
        for batch_df in split_into_batches(backlog, polls_per_batch):
            batch_df.write.parquet(
                f"{staging.data_dir}/{table_name}.parquet", mode="append"
            )
            monitor_polls(staging.stream(table_name), output).awaitTermination()
    monitor_polls(stream, output, watchlist).awaitTermination()
    return monitor


def hourly_health_table(spark: SparkSession, output: str) -> KeyedState:
    """Return the table maintained by `track_poll_health`."""
    key = ["server", "hour_start"]
    day = utc_date("hour_start")
    return KeyedState(
        spark, f"{output}/hourly_health", HOURLY_HEALTH_SCHEMA, key, within=day
    )


def track_poll_health(
    polls: DataFrame, output: str, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain hourly counts per server, counting each poll once in its event-time hour.

    A watermark cannot guarantee this for arbitrarily late data, so polls are stored by hour and
    server, and each batch reads and re-aggregates only the (server, hour) pairs it affects.
    """
    spark = polls.sparkSession
    partitioning = {"within": time_bucket("ts", HOUR), "bucket_by": ["server"]}
    seen_polls = KeyedState(
        spark, f"{output}/polls", SCHEMAS["setting_polls"], ["seq"], **partitioning
    )
    health_table = hourly_health_table(spark, output)
    hour_start = time_bucket_start("ts", HOUR).alias("hour_start")

    def process_batch(batch_df: DataFrame) -> None:
        seen_polls.insert_new(batch_df.distinct())
        affected_keys = batch_df.select("server", hour_start).distinct()
        candidate_polls = seen_polls.read_around(batch_df).select("*", hour_start)
        affected_polls = lookup_join(
            candidate_polls,
            affected_keys,
            health_table.key,
            spread_by=["seq"],
            salts=MANY_SALTS,
        )
        health_table.upsert(hourly_health(affected_polls))

    return start_stream(polls, output, process_batch, every)
