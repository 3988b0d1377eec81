"""CLI tests, run in-process against a minimal fleet."""

from datetime import timedelta

import pytest

from fleetwarden.cli import main
from tests.support import (
    LINUX_SERVER,
    NOW,
    ROOT,
    deliver,
    file_row,
    directory_row,
    collect_sorted_rows,
    write_fleet,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    data_dir = write_fleet(
        tmp_path / "data",
        fleet_servers=[LINUX_SERVER],
        file_entries=[
            directory_row(ROOT),
            file_row(f"{ROOT}/a/wp-config.php", size=9540),
            file_row(f"{ROOT}/a/wordpress-backups/a.zip", age=timedelta(days=40)),
        ],
        scan_targets=[(1, "s1", "https://a", None, "web")],
        db_catalog=[("web", "shop")],
        db_rows=[("web", "shop", "t", 1, NOW, "{}")],
        watchlist=[("web", "a", "ops@example.org", None)],
        panel_domains=[("web", 1, "a")],
        panel_hosting=[("web", 1, "false")],
        setting_polls=[(1, "web", "a", NOW, "true")],
    )

    def run_command(command_line):
        io_args = f"--data {data_dir} --output {tmp_path}/out"
        status = main(
            command_line.format(io=io_args, data=data_dir, tmp=tmp_path).split()
        )
        return status, capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    ("line", "status", "printed"),
    [
        ("audit {io} --profile windows --scan s1", 1, "passed False: 1"),
        ("sweep {io}", 1, "verdict ACTIVELY COMPROMISED: 1"),
        ("monitor {io}", 0, "action ALERT: 1"),
        ("worklist {io}", 0, "action RESTORE_CONFIG: 1"),
        ("replay {io}", 0, ""),
        ("snapshot {io}", 0, "link BOTH: 1"),
        (
            "retention {io} --as-of 2026-04-20 --days 30 --dry-run",
            0,
            "outcome EXPIRED: 1",
        ),
        ("retention {io} --as-of 2026-04-20", 0, "outcome NOTHING_EXPIRED: 1"),
        ("stream health {io}", 0, ""),
        ("stream alerts {io} --files-per-batch 1", 0, ""),
        ("stream alerts {io}", 0, ""),
        ("coverage {io}", 1, "complete False: 1"),
        ("ingest {io}", 0, ""),
        ("backup {io} --typed", 0, "status OK: 1"),
        ("issues --output {tmp}/out", 0, ""),
        ("score {io} --test-from 2026-04-16", 0, "area_under_roc"),
        ("query expired_backups --data {data} --as-of 2030-01-01", 0, "a.zip"),
    ],
)
def test_job_exit_status_and_output(run, line, status, printed):
    exit_status, output = run(line)
    assert exit_status == status
    assert printed in output


def test_audit_report_can_be_printed(run):
    run("audit {io} --reports")
    _, report = run("audit-report --output {tmp}/out --scan s1 --target https://a")
    assert "Target: https://a" in report


def test_monitor_reads_stored_snapshot(run):
    run("snapshot {io}")
    assert run("monitor-snapshots {io} --snapshots {tmp}/out") == (
        0,
        "action ALERT: 1\n",
    )


def test_leftovers_command_lists_superseded_batches_of_all_tables(run):
    run("monitor {io} --as-of 2026-04-20")
    assert run("leftovers --output {tmp}/out")[1].count("\n") == 1
    run("monitor {io} --as-of 2026-04-21")
    superseded_paths = run("leftovers --output {tmp}/out")[1].splitlines()
    assert [path.split("/out/")[1].split("-")[0] for path in superseded_paths] == [
        "state/part=all.0/batch=00000001",
        "state/part=all.0/batch=00000002",
        "unaddressed/batch=00000001",
    ]


def test_backup_can_be_restored(spark, run, tmp_path):
    assert run("backup {io}") == (0, "status OK: 1\n")
    run("restore --backups {tmp}/out --server web --database shop --output {tmp}/back")
    restored = spark.read.parquet(f"{tmp_path}/back")
    assert collect_sorted_rows(restored) == [("web", "shop", "t", 1, NOW, "{}")]


def test_sweep_reads_inventory_output(run, tmp_path):
    site_dir = tmp_path / "mount/vhosts/b"
    (site_dir / "wp-content/plugins/sp-faq/wpos-analytics").mkdir(parents=True)
    (site_dir / "wp-config.php").touch()
    (tmp_path / "roots.csv").write_text(
        f"server,root,prefix\nweb,{tmp_path}/mount,/var/www/\n"
    )
    with pytest.raises(ValueError, match="file_entries.parquet"):
        run("inventory --roots {tmp}/roots.csv --output {data}")
    deliver(tmp_path / "listed", "fleet_servers", [LINUX_SERVER])
    run("inventory --roots {tmp}/roots.csv --output {tmp}/listed")
    status, output = run("sweep --data {tmp}/listed --output {tmp}/out --known-threats")
    assert (status, output.splitlines()[1:]) == (0, ["verdict BACKDOOR PRESENT: 1"])


@pytest.mark.parametrize("days", ["-1", "1.5", "many"])
def test_invalid_retention_days_are_rejected(run, days):
    with pytest.raises(SystemExit) as exc_info:
        run("retention {io} --days " + days)
    assert exc_info.value.code == 2
