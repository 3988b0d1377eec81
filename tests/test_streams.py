"""Streaming results match batch results across micro-batch boundaries, failures and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fleetwarden.operators.sweep.threats import Threats
from fleetwarden.operators.sweep.verdicts import VERDICTS_BY_SEVERITY
from fleetwarden.plans.audit import ingest_captures
from fleetwarden.queries.audit import compliance_summary, compliance_summary_stream
from fleetwarden.queries.statements import statement
from fleetwarden.sources.fleet import Fleet
from fleetwarden.streaming.audit import live_totals_table, track_compliance
from fleetwarden.streaming.monitor import (
    hourly_health_table,
    monitor_polls,
    track_poll_health,
)
from fleetwarden.streaming.sweep import live_verdicts_table, track_verdicts
from tests.awkward_fleet import generate_edge_case_tables
from tests.support import (
    LINUX_SERVER,
    NOW,
    ROOT,
    assert_matches_sql,
    deliver,
    file_row,
    make_df,
    measuring,
    collect_sorted_rows,
    stop_after_table_commit,
    stopping_before_commit_of,
    write_fleet,
)


class IncrementalFeed:
    """Edge-case fleet data, with one shuffled table delivered in overlapping batches."""

    def __init__(self, spark, base_dir, table, in_order=False):
        tables = generate_edge_case_tables(seed=2)
        rows = tables.pop(table)
        if in_order:
            rows.sort(key=lambda row: row[0])
        batch_size = len(rows) // 3
        self.deliveries = [
            rows[:batch_size],
            rows[batch_size - 20 : 2 * batch_size],
            rows[2 * batch_size - 20 :],
        ]
        self._folder = base_dir / "data"
        self._table = table
        self.fleet = Fleet(spark, write_fleet(self._folder, **tables))
        self.stream = self.fleet.stream(table)
        self.output = str(base_dir / "output")

    def deliver(self, rows):
        deliver(self._folder, self._table, rows)

    def run(self, start_query, output_tables):
        """Restart the stream for each batch, injecting failures around the second one's commits."""
        failures = [
            *map(stopping_before_commit_of, output_tables),
            stop_after_table_commit(output_tables[-1]),
        ]
        for batch_index, rows in enumerate(self.deliveries):
            self.deliver(rows)
            for failure in failures if batch_index == 1 else ():
                with failure, pytest.raises(StreamingQueryException, match="Stopped"):
                    start_query().awaitTermination()
            start_query().awaitTermination()
            yield

    def assert_equals(self, result_df, query_name, ignored_columns=()):
        assert (
            assert_matches_sql(
                result_df, statement(query_name), self.fleet.data_dir, ignored_columns
            )
            > 0
        )


def test_hourly_health_does_not_double_count(spark, tmp_path):
    feed = IncrementalFeed(spark, tmp_path, "setting_polls")
    list(
        feed.run(lambda: track_poll_health(feed.stream, feed.output), ["hourly_health"])
    )
    feed.assert_equals(
        hourly_health_table(spark, feed.output).read(), "hourly_poll_health"
    )


def test_compliance_totals_reflect_latest_captures(spark, tmp_path):
    feed = IncrementalFeed(spark, tmp_path, "http_captures")
    targets_df = feed.fleet["scan_targets"]
    initial_targets_df = targets_df.filter("scan_id != 'scan-2'")
    output_tables = ["readings", "live_totals"]
    list(
        feed.run(
            lambda: track_compliance(feed.stream, initial_targets_df, feed.output),
            output_tables,
        )
    )
    # The targets for scan-2 arrive only after all of its captures have been processed.
    track_compliance(feed.stream, targets_df, feed.output).awaitTermination()
    feed.assert_equals(
        live_totals_table(spark, feed.output).read(), "compliance_summary"
    )


def test_verdicts_retain_earlier_evidence_and_never_decrease_in_severity(
    spark, tmp_path
):
    feed = IncrementalFeed(spark, tmp_path, "file_entries")
    static_inputs = feed.fleet["fleet_servers"], Threats.from_table(
        feed.fleet["threat_list"]
    )
    table, previous = live_verdicts_table(spark, feed.output), {}
    for _ in feed.run(
        lambda: track_verdicts(feed.stream, *static_inputs, feed.output),
        ["live_verdicts"],
    ):
        current = {
            row[:2]: VERDICTS_BY_SEVERITY.index(row[-1])
            for row in collect_sorted_rows(table.read())
        }
        assert all(current[site] >= severity for site, severity in previous.items())
        previous = current
    feed.assert_equals(table.read(), "site_verdicts")


def home_page(n):
    return (n, "s1", f"t{n}", "GET", f"t{n}/", NOW, True, "HTTP/2 200", "")


def test_batch_and_stream_read_plain_and_ingested_captures(spark, tmp_path):
    targets = [(n, "s1", f"t{n}", None, None) for n in range(3)]
    data_dir = write_fleet(tmp_path, scan_targets=targets, http_captures=[home_page(0)])
    ingest_captures(make_df(spark, "http_captures", [home_page(1)]), data_dir)
    totals = collect_sorted_rows(compliance_summary(spark, data_dir))
    assert [reachable for *_, reachable, _ in totals] == [True, True, False]
    assert collect_sorted_rows(compliance_summary_stream(spark, data_dir)) == totals


def test_batch_and_stream_read_only_current_inventory(spark, tmp_path):
    fleet = Fleet(spark, tmp_path / "data")
    output_dir = f"{tmp_path}/out"
    for site in ("gone", "current"):
        entries_df = make_df(
            spark, "file_entries", [file_row(f"{ROOT}/{site}/wp-config.php")]
        )
        fleet.loaded("file_entries").replace(entries_df)
    servers_df = make_df(spark, "fleet_servers", [LINUX_SERVER])
    track_verdicts(
        fleet.stream("file_entries"), servers_df, Threats(), output_dir
    ).awaitTermination()
    assert collect_sorted_rows(
        live_verdicts_table(spark, output_dir).read(), "site_dir"
    ) == [(f"{ROOT}/current",)]
    assert collect_sorted_rows(fleet["file_entries"]) == collect_sorted_rows(entries_df)
    deliver(tmp_path / "data", "file_entries", [])
    for read in (fleet.stream, fleet.__getitem__):
        with pytest.raises(ValueError, match="takes no loaded"):
            read("file_entries")


# Stream name -> (source table, factory for its n-th row, function that starts the query).
GROWTH_CASES = {
    "alerts": (
        "setting_polls",
        lambda n: (n, "web", f"d{n}", NOW, "false"),
        lambda rows, fleet, output_dir: monitor_polls(
            rows, output_dir, fleet["watchlist"]
        ),
    ),
    "health": (
        "setting_polls",
        lambda n: (n, f"s{n}", "d", NOW, "true"),
        lambda rows, _, output_dir: track_poll_health(rows, output_dir),
    ),
    "compliance": (
        "http_captures",
        home_page,
        lambda rows, fleet, output_dir: track_compliance(
            rows, fleet["scan_targets"], output_dir
        ),
    ),
    "verdicts": (
        "file_entries",
        lambda n: file_row(f"{ROOT}/{n}/wp-config.php"),
        lambda rows, fleet, output_dir: track_verdicts(
            rows, fleet["fleet_servers"], Threats(), output_dir
        ),
    ),
}


@pytest.mark.parametrize("name", GROWTH_CASES)
def test_small_batch_avoids_full_state_scan_and_leaks_no_checkpoints(
    spark, tmp_path, name
):
    table, make_row, start_query = GROWTH_CASES[name]
    static_tables = {
        "fleet_servers": [LINUX_SERVER],
        "scan_targets": [(1, "s1", "t60000", None, None)],
    }
    fleet = Fleet(
        spark,
        write_fleet(
            tmp_path, **static_tables, **{table: [*map(make_row, range(60_000))]}
        ),
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    start_query(fleet.stream(table), fleet, f"{tmp_path}/out").awaitTermination()
    deliver(tmp_path, table, [make_row(60_000)])
    checkpoints_before = set(checkpoint_dir.glob("*/*"))
    with measuring(spark) as metrics:
        start_query(fleet.stream(table), fleet, f"{tmp_path}/out").awaitTermination()
    assert 0 < metrics.rows_read < 10_000
    assert set(checkpoint_dir.glob("*/*")) == checkpoints_before
