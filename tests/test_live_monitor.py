"""Tests for the streaming monitor across arbitrary micro-batch boundaries and restarts."""

import os
import tracemalloc
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwarden.operators.monitor.live import (
    exclude_backlog,
    select_backlog,
    find_hot_domains,
    follow_domain,
)
from fleetwarden.queries.monitor import outage_alerts
from fleetwarden.queries.statements import statement
from fleetwarden.sources.fleet import Fleet
from fleetwarden.streaming import monitor
from fleetwarden.streaming.monitor import LiveMonitor, catch_up, monitor_polls
from tests.support import (
    NOW,
    Stopped,
    assert_matches_sql,
    deliver,
    make_df,
    collect_sorted_rows,
    write_fleet,
)
from tests.test_streams import IncrementalFeed


class FakeGroupState:
    """In-memory fake of Spark's GroupState for a single key."""

    get = None

    @property
    def exists(self):
        return self.get is not None

    def update(self, value):
        self.get = value


def chunk_of(polls):
    return pd.DataFrame(polls, columns=["seq", "micros", "disabled"])


def detect_changes_sequentially(polls):
    changes, last_state = [], None
    for seq, micros, disabled in polls:
        if last_state is None or micros >= last_state[0]:
            if disabled != (last_state is not None and last_state[1]):
                changes.append((seq, disabled, last_state is None))
            last_state = micros, disabled
    return changes


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(-3, 3), st.booleans()), max_size=25), st.randoms()
)
def test_shuffled_batches_with_duplicates_match_sequential_processing(readings, rng):
    polls = [
        (seq, seq // 2 + lag, disabled) for seq, (lag, disabled) in enumerate(readings)
    ]
    state, actual, end = FakeGroupState(), [], 0
    while end < len(polls):
        start, end = end, end + rng.randint(1, 9)
        batch = polls[start:end] + rng.choices(polls[:end], k=3)
        rng.shuffle(batch)
        for changes in follow_domain(
            ("web", "d"), map(chunk_of, [batch[:2], batch[2:]]), state
        ):
            actual += changes[["seq", "disabled", "is_first"]].itertuples(
                index=False, name=None
            )
    assert actual == detect_changes_sequentially(polls)


def test_memory_scales_with_new_polls_per_batch_not_history_size():
    def measure_peak_bytes(start_seq, end_seq):
        blocks = (
            np.arange(start, start + 10_000)
            for start in range(start_seq, end_seq, 10_000)
        )
        chunks = (
            chunk_of({"seq": n, "micros": n, "disabled": n % 9999 == 0}) for n in blocks
        )
        tracemalloc.start()
        list(follow_domain(("web", "hot"), chunks, state))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak

    state, size = FakeGroupState(), 200_000
    assert (
        max(measure_peak_bytes(n * size, (n + 1) * size) for n in range(10)) < 60 * size
    )
    assert measure_peak_bytes(0, 10 * size) < 5 * size


def drop_log_entry(log_dir: Path, batch_id: int) -> None:
    """Delete a streaming log entry to simulate a crash just before it was written."""
    (log_dir / str(batch_id)).unlink()
    (log_dir / f".{batch_id}.crc").unlink(missing_ok=True)


def test_messages_are_queued_exactly_once_across_restarts(
    spark, tmp_path, like_a_cluster
):
    feed = IncrementalFeed(spark, tmp_path, "setting_polls", in_order=True)
    output_dir = Path(feed.output)
    live_monitor = LiveMonitor(spark, feed.output)
    assert live_monitor.outbox.read().isEmpty()

    def run_streams(watchlist_df=feed.fleet["watchlist"]):
        monitor_polls(feed.stream, feed.output, watchlist_df).awaitTermination()

    for batch_id, rows in enumerate(feed.deliveries):
        feed.deliver(rows)
        # Persist state and changes without queuing any messages yet.
        run_streams(watchlist_df=None)
        for sinks in (["changes"], ["outbox", "quarantine"]) if batch_id else ():
            for sink in sinks:
                drop_log_entry(output_dir / f"{sink}_checkpoint/commits", batch_id)
                if batch_id == 1:
                    drop_log_entry(output_dir / sink / "_spark_metadata", batch_id)
            run_streams()
        if not batch_id:
            run_streams()

    feed.assert_equals(live_monitor.changes.read(), "on_time_transitions")
    feed.assert_equals(
        live_monitor.outbox.read().drop("ts", "body"), "streamed_messages", ["alert_id"]
    )
    alert_ids = collect_sorted_rows(live_monitor.outbox.read(), "alert_id")
    assert len(set(alert_ids)) == len(alert_ids)
    rejected_sql = (
        f"SELECT seq FROM ({statement('setting_status')}) WHERE status IS NULL"
    )
    assert_matches_sql(
        live_monitor.quarantine().select("seq"), rejected_sql, feed.fleet.data_dir
    )
    feed.assert_equals(live_monitor.statuses(), "latest_setting_state")


def test_byte_limit_creates_one_micro_batch_per_delivery(
    spark, tmp_path, like_a_cluster
):
    feed = IncrementalFeed(spark, tmp_path, "setting_polls", in_order=True)
    for rows in feed.deliveries:
        feed.deliver(rows)
    for offset_seconds, file in enumerate(
        sorted(tmp_path.glob("data/setting_polls.parquet/*"))
    ):
        os.utime(file, (0, NOW.timestamp() + offset_seconds))
    streams = monitor_polls(
        feed.fleet.stream("setting_polls", bytes_per_batch=1), feed.output
    )
    streams.awaitTermination()
    assert len(list(tmp_path.glob("output/changes_checkpoint/commits/[0-9]"))) == 4
    feed.assert_equals(
        LiveMonitor(spark, feed.output).changes.read(), "on_time_transitions"
    )


def test_hot_domain_backlog_uses_bounded_batches_across_restart(
    spark, tmp_path, like_a_cluster, monkeypatch
):
    rng = np.random.default_rng(1)
    polls = [
        (seq, "web", "hot" if 200 <= seq < 3200 else f"d{seq % 50}", ts, value)
        for seq in rng.permutation(3400).tolist()
        for ts in [NOW + timedelta(seconds=seq + int(rng.integers(3)))]
        for value in [str(rng.choice(["true", "false", "?"]))]
    ]
    fleet = Fleet(spark, write_fleet(tmp_path, setting_polls=polls[:1700]))
    deliver(tmp_path, "setting_polls", polls[1700:])
    for file in tmp_path.glob("setting_polls.parquet/*"):
        os.utime(file, (0, 0))
    batch_sizes = []

    def record_size_and_fail_once(*args):
        (streams := monitor_polls(*args)).awaitTermination()
        batch_sizes.append(streams.queries[0].lastProgress.numInputRows)
        if len(batch_sizes) == 1:
            raise Stopped
        return streams

    monkeypatch.setattr(monitor, "monitor_polls", record_size_and_fail_once)
    with pytest.raises(Stopped):
        catch_up(fleet, f"{tmp_path}/out", polls_per_batch=1200)
    live_monitor = catch_up(
        fleet, f"{tmp_path}/out", fleet["watchlist"], polls_per_batch=1200
    )
    *backlog_sizes, table_size = batch_sizes
    assert (
        len(backlog_sizes) > 2
        and max(backlog_sizes) <= 1200
        and table_size == len(polls)
    )
    assert live_monitor.rejected.read().count() == sum(
        value == "?" for *_, value in polls
    )
    assert assert_matches_sql(
        live_monitor.changes.read(), statement("on_time_transitions"), tmp_path
    )
    deliver(tmp_path, "setting_polls", [(6000, "web", "new", NOW, "false")])
    monitor_polls(fleet.stream("setting_polls"), f"{tmp_path}/out").awaitTermination()
    assert_matches_sql(
        live_monitor.changes.read(), statement("on_time_transitions"), tmp_path
    )


def test_backlog_is_selected_by_per_domain_progress(spark, like_a_cluster):
    seq_ranges = {
        "behind": range(0, 50),
        "nearly": range(50, 100),
        "new": range(100, 150),
    }
    rows = [
        (seq, "web", domain, NOW, "true")
        for domain, seqs in seq_ranges.items()
        for seq in seqs
    ]
    polls_df = make_df(
        spark, "setting_polls", [*rows, (900, "web", "ahead", NOW, "true")]
    )
    high_water_marks = [
        ("web", "behind", 9),
        ("web", "nearly", 95),
        ("web", "ahead", 900),
    ]
    statuses_df = spark.createDataFrame(
        high_water_marks, "server string, domain string, seq long"
    )
    hot_domains_df = find_hot_domains(polls_df, statuses_df, polls_per_batch=20)
    assert collect_sorted_rows(hot_domains_df, "domain", "seen_seq", "last_seq") == [
        ("behind", 9, 49),
        ("new", None, 149),
    ]
    backlog_seqs = [
        seq
        for (seq,) in collect_sorted_rows(
            select_backlog(polls_df, hot_domains_df), "seq"
        )
    ]
    assert backlog_seqs == [*range(10, 50), *seq_ranges["new"]]
    other_seqs = [
        seq
        for (seq,) in collect_sorted_rows(
            exclude_backlog(polls_df, hot_domains_df), "seq"
        )
    ]
    assert other_seqs == [*seq_ranges["nearly"], 900]


def test_outages_report_alerts_delayed_or_missed_due_to_late_polls(spark, tmp_path):
    readings = {
        "prompt": [(0, "true"), (10, "false"), (20, "false")],
        "delayed": [(0, "true"), (30, "false"), (10, "false"), (40, "true")],
        "hidden": [(0, "true"), (20, "true"), (10, "false")],
    }
    arrivals = [
        (domain, *reading)
        for domain, history in readings.items()
        for reading in history
    ]
    polls = [
        (seq, "web", domain, NOW + timedelta(seconds=offset_seconds), value)
        for seq, (domain, offset_seconds, value) in enumerate(arrivals)
    ]
    outages_df = outage_alerts(spark, write_fleet(tmp_path, setting_polls=polls * 2))
    assert collect_sorted_rows(
        outages_df, "domain", "n_polls", "outcome", "delay_seconds"
    ) == [
        ("delayed", 2, "DELAYED", 20),
        ("hidden", 1, "NOT_RAISED", None),
        ("prompt", 2, "AT_ONCE", 0),
    ]


def test_running_monitor_queues_messages_as_polls_arrive(
    spark, tmp_path, like_a_cluster
):
    fleet = Fleet(
        spark, write_fleet(tmp_path, watchlist=[("web", "d", "ops@example.org", None)])
    )
    output_dir = f"{tmp_path}/out"
    polls_df = fleet.stream("setting_polls")
    streams = monitor_polls(
        polls_df, output_dir, fleet["watchlist"], every=timedelta(seconds=0.2)
    )
    try:
        for seq, value in enumerate(["false", "true"]):
            batch_df = spark.createDataFrame(
                [(seq, "web", "d", NOW, value)], polls_df.schema
            )
            batch_df.coalesce(1).write.parquet(
                f"{tmp_path}/setting_polls.parquet", mode="append"
            )
            for query in streams.queries:
                query.processAllAvailable()
    finally:
        streams.stop()
    outbox_df = LiveMonitor(spark, output_dir).outbox.read()
    assert collect_sorted_rows(outbox_df, "seq", "action") == [
        (0, "ALERT"),
        (1, "RESOLVED"),
    ]


def test_rejects_output_path_with_glob_characters(spark):
    with pytest.raises(ValueError, match="may not hold"):
        LiveMonitor(spark, "/results/run[1]")
