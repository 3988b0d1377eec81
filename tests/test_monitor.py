"""Tests for the monitor's alert rules, job idempotency and failure recovery."""

from datetime import date, timedelta

import pytest

from fleetwarden.operators.monitor.polls import setting_transitions
from fleetwarden.plans.monitor import (
    messages_by_snapshot,
    monitor_snapshots,
    queue_messages,
    run_monitor,
    snapshot_panels,
    ingest_polls,
    update_state,
)
from tests.support import (
    NOW,
    Stopped,
    make_df,
    collect_sorted_rows,
    stopping_before_commit_of,
)

POLL_INTERVAL = timedelta(minutes=15)
WATCHLIST = [
    ("web", "a.example", "ops@example.org", None),
    ("web", "a.example", "ops@example.org", ""),
    ("web", "a.example", None, "x@example.org"),
]


def make_poll_rows(domain, values, first_seq=1):
    numbered = enumerate(values, first_seq)
    return [
        (seq, "web", domain, NOW - (99 - seq) * POLL_INTERVAL, value)
        for seq, value in numbered
    ]


def test_detects_setting_transitions(spark):
    polls = [
        *make_poll_rows("steady", ["true", "true"]),
        *make_poll_rows("flapping", ["true", "FALSE", "false", "True", "false"], 11),
        *make_poll_rows("blind", ["false", "n/a", None, "false"], 21),
        *make_poll_rows("a-b.com", ["false"], 31),
        *make_poll_rows("a.b.com", ["false"], 41),
    ]
    transitions_df = setting_transitions(make_df(spark, "setting_polls", polls))
    assert collect_sorted_rows(transitions_df, "seq", "prev_status", "action") == [
        (12, "enabled", "ALERT"),
        (14, "disabled", "RESOLVED"),
        (15, "enabled", "ALERT"),
        (21, "unknown", "ALERT"),
        (31, "unknown", "ALERT"),
        (41, "unknown", "ALERT"),
    ]


def test_state_ignores_stale_invalid_and_duplicate_polls(spark, tmp_path):
    old, new, invalid = make_poll_rows("a.example", ["true", "false", "1"])
    for batch in ([old], [new], [old, invalid], [new]):
        state = update_state(make_df(spark, "setting_polls", batch), tmp_path)
    assert collect_sorted_rows(state.read(), "status", "seq") == [("disabled", 2)]


def test_poll_ingestion_is_idempotent(spark, tmp_path):
    polls = make_poll_rows("a.example", ["true", "false ", None])
    for batch in (polls[:2], polls):
        tables = ingest_polls(make_df(spark, "setting_polls", batch), tmp_path)
    assert collect_sorted_rows(tables.accepted.read(), "seq") == [(1,)]
    assert collect_sorted_rows(
        tables.quarantine.read(), "seq", "raw_value", "reject_reason"
    ) == [
        (2, "false ", "unexpected"),
        (3, None, "missing"),
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_rerun_queues_only_new_messages(spark, tmp_path):
    polls = make_poll_rows("a.example", ["false", "true"], 97)
    for history in (polls[:1], polls):
        transitions_df = setting_transitions(make_df(spark, "setting_polls", history))
        outbox = queue_messages(
            transitions_df, make_df(spark, "watchlist", WATCHLIST), tmp_path
        )
    alert, resolved = sorted(outbox.read().collect())
    assert alert.subject == "ALERT: ASP.NET disabled on a.example [web]"
    assert resolved.subject == "RESOLVED: ASP.NET re-enabled on a.example [web]"
    assert alert.sender == "monitor@a.example"
    assert "a.example on web at 2026-04-19 23:30:00 UTC" in alert.body
    assert alert.alert_id != resolved.alert_id


@pytest.fixture
def run(spark, tmp_path):
    """Return a monitor runner for the n-th 15-minute interval; the domain was last polled as enabled."""

    def run_at_interval(n, value):
        return run_monitor(
            make_df(spark, "watchlist", WATCHLIST),
            make_df(spark, "panel_domains", [("web", 1, "a.example")]),
            make_df(spark, "panel_hosting", [("web", 1, value)]),
            make_df(spark, "setting_polls", make_poll_rows("a.example", ["true"], 200)),
            tmp_path,
            NOW + n * POLL_INTERVAL,
        )

    return run_at_interval


def test_scheduled_runs_alert_once_and_resolve(run):
    for n, value in [(0, "false"), (1, "?"), (2, "false"), (3, "true"), (0, "false")]:
        tables = run(n, value)
    assert [
        action
        for _, action in collect_sorted_rows(tables.decisions.read(), "run", "action")
    ] == [
        "ALERT",
        "REJECTED",
        "NONE",
        "RESOLVED",
    ]
    assert collect_sorted_rows(tables.outbox.read(), "ts", "action") == [
        (NOW, "ALERT"),
        (NOW + 3 * POLL_INTERVAL, "RESOLVED"),
    ]
    assert collect_sorted_rows(tables.state.read(), "status") == [("enabled",)]
    assert collect_sorted_rows(tables.unaddressed.read()) == WATCHLIST[2:]


@pytest.mark.parametrize(
    ("table", "next_run"),
    [("decisions", 0), ("outbox", 0), ("state", 1), ("finished_runs", 1)],
)
def test_message_is_queued_exactly_once_after_interrupted_run(run, table, next_run):
    run(-1, "true")
    with stopping_before_commit_of(table), pytest.raises(Stopped):
        run(0, "false")
    tables = run(next_run, "false")
    assert collect_sorted_rows(tables.outbox.read(), "action") == [("ALERT",)]
    assert collect_sorted_rows(tables.state.read(), "status") == [("disabled",)]


def test_snapshot_overwrites_only_its_date_partition(spark, tmp_path):
    hosting_df = make_df(spark, "panel_hosting", [])
    for day, name in [(1, "first"), (2, "wrong"), (2, "second")]:
        domains_df = make_df(spark, "panel_domains", [("web", 1, name)])
        table = snapshot_panels(domains_df, hosting_df, tmp_path, date(2026, 4, day))
    assert collect_sorted_rows(table.read(), "name", "link") == [
        ("first", "NO_HOSTING"),
        ("second", "NO_HOSTING"),
    ]


def test_snapshots_are_processed_exactly_once_in_order(spark, tmp_path):
    def write_snapshot(day, value):
        domains_df = make_df(
            spark, "panel_domains", [("web", 1, "a.example"), ("web", 2, "a.example")]
        )
        hosting_df = make_df(spark, "panel_hosting", [("web", 1, value)])
        snapshot_panels(domains_df, hosting_df, tmp_path, date(2026, 4, day))

    def process_snapshots():
        return monitor_snapshots(
            tmp_path, make_df(spark, "watchlist", WATCHLIST), tmp_path / "out"
        )

    for day, value in [(4, "TRUE"), (1, "false"), (2, "?")]:
        write_snapshot(day, value)
    with stopping_before_commit_of("state"), pytest.raises(Stopped):
        process_snapshots()
    process_snapshots()
    write_snapshot(3, "false")
    tables = process_snapshots()
    actions = [
        action
        for _, action in collect_sorted_rows(tables.decisions.read(), "run", "action")
    ]
    assert actions == ["ALERT", "REJECTED", "OUTDATED", "RESOLVED"]
    assert collect_sorted_rows(
        messages_by_snapshot(tables), "snapshot_date", "prev_status", "action"
    ) == [
        (date(2026, 4, 1), "unknown", "ALERT"),
        (date(2026, 4, 4), "disabled", "RESOLVED"),
    ]
    assert collect_sorted_rows(tables.state.read(), "status") == [("enabled",)]
