"""CLI with one subcommand per job. Jobs read a fleet directory and write to an output directory.

The exit code is 0 on success, 1 if the job failed or detected a problem, and 2 for invalid options.
"""

import argparse
import inspect
import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwarden.functions.times import to_utc, format_path_timestamp
from fleetwarden.operators.audit.profiles import PROFILES, REPORTING, STANDARD
from fleetwarden.operators.backups.databases import dump_files
from fleetwarden.operators.backups.retention import VHOSTS_ROOT, RetentionPolicy
from fleetwarden.operators.monitor.delivery import ABANDONED, RECEIPTS_SCHEMA, Retries
from fleetwarden.operators.monitor.polls import setting_transitions
from fleetwarden.operators.sweep.known_threats import KNOWN_THREATS
from fleetwarden.operators.sweep.threats import Threats
from fleetwarden.operators.sweep.verdicts import COMPROMISED
from fleetwarden.plans import (
    audit,
    backup,
    monitor,
    retention,
    scorecard,
    scoring,
    sweep,
)
from fleetwarden.plans.table_exports import TableExportStore
from fleetwarden.queries.catalog import all_queries
from fleetwarden.session import build_session
from fleetwarden.sources.fleet import Fleet
from fleetwarden.sources.folders import escape_glob
from fleetwarden.sources.jdbc import (
    DatabaseSource,
    LiveServer,
    fetch_databases,
    fetch_panel_tables,
)
from fleetwarden.sources.store import superseded_folders
from fleetwarden.streaming.audit import track_compliance
from fleetwarden.streaming.monitor import (
    catch_up,
    monitor_polls,
    queued_messages,
    track_poll_health,
)
from fleetwarden.streaming.sweep import track_verdicts

Job = Callable[[SparkSession, Namespace], bool | None]

_JOBS: dict[str, tuple[Job, list[tuple[str, dict]]]] = {}


def _parse_timestamp(text: str) -> datetime:
    return to_utc(datetime.fromisoformat(text))


def _parse_int(text: str) -> int:
    if not (text.isascii() and text.isdigit()):
        raise argparse.ArgumentTypeError(f"{text!r} is not a non-negative integer")
    return int(text)


def _load_live_servers(path: str) -> list[LiveServer]:
    try:
        return [LiveServer(**server) for server in json.loads(Path(path).read_text())]
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _option(flag: str, help_text: str, **kwargs) -> tuple[str, dict]:
    return flag, {"help": help_text, **kwargs}


DATA_OPTION = _option("--data", "the folder of the fleet's tables", required=True)
OUTPUT_OPTION = _option(
    "--output", "the folder of the job's results and state", required=True
)
AS_OF_OPTION = _option(
    "--as-of", "the time of the run in ISO form; by default now", type=_parse_timestamp
)
PROFILE_OPTION = _option(
    "--profile", "the rule profile", choices=PROFILES, default="standard"
)
SERVERS_OPTION = _option(
    "--servers",
    "a JSON list of name, platform and JDBC options",
    type=_load_live_servers,
    required=True,
)
THREATS_OPTION = _option(
    "--known-threats",
    "use the built-in indicators, not the threat list",
    action="store_true",
)


def _register_job(name: str, *options: tuple[str, dict]) -> Callable[[Job], Job]:
    """Register a job as a subcommand. The job returns True if it detects a problem."""

    def register(job: Job) -> Job:
        _JOBS[name] = (job, list(options))
        return job

    return register


def _load_threats(fleet: Fleet, args: Namespace) -> Threats:
    return (
        KNOWN_THREATS
        if args.known_threats
        else Threats.from_table(fleet["threat_list"])
    )


def _print_counts(rows: DataFrame, column: str) -> dict:
    """Print and return row counts grouped by a status column."""
    counts = dict(rows.groupBy(column).count().collect())
    for value, count in sorted(counts.items()):
        print(f"{column} {value}: {count}")
    return counts


@_register_job(
    "audit",
    DATA_OPTION,
    OUTPUT_OPTION,
    PROFILE_OPTION,
    _option("--scan", "audit only this scan; may be repeated", action="append"),
    _option(
        "--reports",
        "write reports too; they quote cookies in full",
        action="store_true",
    ),
)
def _run_audit(spark: SparkSession, args: Namespace) -> bool:
    """Audit websites from their captured responses. Exit 1 if any site fails."""
    fleet = Fleet(spark, args.data)
    scan_filter = F.col("scan_id").isin(args.scan) if args.scan else F.lit(True)
    inputs = [
        fleet[name].filter(scan_filter) for name in ("scan_targets", "http_captures")
    ]
    profile = PROFILES[args.profile]
    profile = REPORTING if args.reports and profile is STANDARD else profile
    tables = audit.run_audit(*inputs, args.output, profile)
    if args.reports:
        audit.write_reports(tables, inputs[0])
    return False in _print_counts(tables.totals.read().filter(scan_filter), "passed")


@_register_job(
    "audit-report",
    OUTPUT_OPTION,
    _option("--scan", "the scan", required=True),
    _option("--target", "the website, without a trailing slash", required=True),
)
def _run_audit_report(spark: SparkSession, args: Namespace) -> None:
    """Print one website's report from the output directory of an audit run with --reports."""
    print(audit.AuditTables(spark, args.output).report(args.scan, args.target), end="")


@_register_job("issues", OUTPUT_OPTION)
def _issues(spark: SparkSession, args: Namespace) -> None:
    """Merge new and changed scans from an audit's output directory into its issue register."""
    findings = audit.AuditTables(spark, args.output).findings.read()
    _print_counts(
        audit.IssueRegister(spark, args.output).merge(findings).read(), "status"
    )


@_register_job("ingest", DATA_OPTION, OUTPUT_OPTION)
def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of HTTP captures into the table of current responses."""
    audit.ingest_captures(Fleet(spark, args.data)["http_captures"], args.output)


@_register_job(
    "inventory",
    OUTPUT_OPTION,
    _option("--roots", "a CSV file of server,root,prefix", required=True),
)
def _run_inventory(spark: SparkSession, args: Namespace) -> None:
    """Build an inventory table from directory trees on mounts, HDFS or object stores."""
    roots = spark.read.csv(
        args.roots, "server string, root string, prefix string", header=True
    )
    inventory = sweep.take_inventory(roots.fillna("", ["prefix"]), args.output)
    _print_counts(inventory.read(), "kind")


@_register_job("sweep", DATA_OPTION, OUTPUT_OPTION, THREATS_OPTION, AS_OF_OPTION)
def _run_sweep(spark: SparkSession, args: Namespace) -> bool:
    """Scan all sites for threats and write reports. Exit 1 on a compromised site or read error."""
    fleet = Fleet(spark, args.data)
    inputs = fleet.inventory(), fleet["fleet_servers"], _load_threats(fleet, args)
    tables = sweep.run_sweep(*inputs, args.output)
    print(
        "reports:",
        sweep.write_reports(tables, fleet["fleet_servers"], args.output, args.as_of),
    )
    errors = _print_counts(tables.errors.read().selectExpr("scope as unread"), "unread")
    return COMPROMISED in _print_counts(tables.verdicts.read(), "verdict") or bool(
        errors
    )


@_register_job("coverage", DATA_OPTION, OUTPUT_OPTION)
def _run_coverage(spark: SparkSession, args: Namespace) -> bool:
    """Write the inventory coverage report. Exit 1 if any server was not fully read."""
    fleet = Fleet(spark, args.data)
    coverage = sweep.write_coverage(
        fleet.inventory(), fleet["fleet_servers"], args.output
    ).read()
    return False in _print_counts(coverage.filter("level = 'server'"), "complete")


@_register_job("worklist", DATA_OPTION, OUTPUT_OPTION, THREATS_OPTION)
def _run_worklist(spark: SparkSession, args: Namespace) -> None:
    """Write the list of files and directories to restore, delete or inspect."""
    fleet = Fleet(spark, args.data)
    inputs = fleet["file_entries"], fleet["fleet_servers"], _load_threats(fleet, args)
    _print_counts(sweep.write_worklist(*inputs, args.output).read(), "action")


@_register_job(
    "score",
    DATA_OPTION,
    OUTPUT_OPTION,
    _option(
        "--test-from",
        "hold out verdicts given from then on",
        type=_parse_timestamp,
        required=True,
    ),
)
def _run_score(spark: SparkSession, args: Namespace) -> None:
    """Train a model on analyst verdicts and score every PHP file."""
    fleet = Fleet(spark, args.data)
    inputs = fleet["file_entries"], fleet["file_reviews"]
    scoring.run_scoring(*inputs, args.output, args.test_from).quality.read().show()


@_register_job("monitor", DATA_OPTION, OUTPUT_OPTION, AS_OF_OPTION)
def _run_monitor(spark: SparkSession, args: Namespace) -> bool:
    """Check each monitored setting once and queue messages. Exit 1 if any value is invalid."""
    fleet = Fleet(spark, args.data)
    table_names = ("watchlist", "panel_domains", "panel_hosting", "setting_polls")
    tables = monitor.run_monitor(
        *[fleet[name] for name in table_names], args.output, args.as_of
    )
    return "REJECTED" in _print_counts(
        tables.decisions.read([format_path_timestamp(args.as_of)]), "action"
    )


@_register_job(
    "monitor-snapshots",
    DATA_OPTION,
    OUTPUT_OPTION,
    _option("--snapshots", "the output folder of a snapshot job", required=True),
)
def _run_monitor_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Check the monitored settings in each unprocessed snapshot and queue messages."""
    watchlist = Fleet(spark, args.data)["watchlist"]
    tables = monitor.monitor_snapshots(args.snapshots, watchlist, args.output)
    _print_counts(tables.outbox.read(), "action")


@_register_job("replay", DATA_OPTION, OUTPUT_OPTION)
def _run_replay(spark: SparkSession, args: Namespace) -> None:
    """Replay the poll history: ingest polls, queue messages and persist state."""
    fleet = Fleet(spark, args.data)
    polls = fleet["setting_polls"]
    monitor.ingest_polls(polls, args.output)
    outbox = monitor.queue_messages(
        setting_transitions(polls), fleet["watchlist"], args.output
    )
    monitor.update_state(polls, args.output)
    _print_counts(outbox.read(), "action")


@_register_job(
    "deliveries",
    OUTPUT_OPTION,
    AS_OF_OPTION,
    _option(
        "--receipts", "the folder of the mailer's receipts, as Parquet", required=True
    ),
    _option(
        "--attempts", "give up after this many", type=int, default=Retries.max_attempts
    ),
)
def _run_deliveries(spark: SparkSession, args: Namespace) -> bool:
    """List messages due for delivery in a monitor's output. Exit 1 if any was abandoned."""
    receipts = spark.read.schema(RECEIPTS_SCHEMA).parquet(escape_glob(args.receipts))
    outbox = queued_messages(spark, args.output)
    retries = Retries(max_attempts=args.attempts)
    tables = monitor.plan_deliveries(outbox, receipts, args.output, args.as_of, retries)
    return ABANDONED in _print_counts(tables.states.read(), "state")


@_register_job("snapshot", DATA_OPTION, OUTPUT_OPTION, AS_OF_OPTION)
def _run_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Write the daily snapshot of the control-panel tables."""
    fleet = Fleet(spark, args.data)
    day = args.as_of.date()
    inputs = fleet["panel_domains"], fleet["panel_hosting"]
    table = monitor.snapshot_panels(*inputs, args.output, day)
    _print_counts(table.read([day.isoformat()]), "link")


@_register_job(
    "live-snapshot",
    SERVERS_OPTION,
    OUTPUT_OPTION,
    AS_OF_OPTION,
    _option("--database", "the control panel's database", required=True),
)
def _run_live_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Write the daily snapshot directly from the control panels' MySQL servers."""
    tables = fetch_panel_tables(spark, args.servers, args.database)
    day = args.as_of.date()
    snapshots = monitor.snapshot_panels(*tables, args.output, day)
    _print_counts(snapshots.read([day.isoformat()]), "link")


@_register_job(
    "catalog",
    DATA_OPTION,
    OUTPUT_OPTION,
    _option("--listings", "the folder of listings", required=True),
)
def _run_catalog(spark: SparkSession, args: Namespace) -> bool:
    """Load the servers' database listings. Exit 1 if any listing is missing."""
    servers = Fleet(spark, args.data)["fleet_servers"]
    catalog = backup.load_catalog(args.listings, servers, args.output).read()
    return False in _print_counts(
        catalog.select("server", "listed").distinct(), "listed"
    )


def _make_run_id(run_time: datetime) -> int:
    return int(f"{run_time:%Y%m%d%H%M%S}")


@_register_job(
    "backup",
    DATA_OPTION,
    OUTPUT_OPTION,
    AS_OF_OPTION,
    _option(
        "--typed", "keep each table's columns and the routines too", action="store_true"
    ),
)
def _run_backup(spark: SparkSession, args: Namespace) -> bool:
    """Export all user databases and list orphaned dumps. Exit 1 if an export or listing fails."""
    fleet = Fleet(spark, args.data)
    run_id = _make_run_id(args.as_of)
    source = DatabaseSource.of(fleet)
    files = fleet["file_entries"]
    if args.typed:
        tables = backup.run_table_backup(
            source, args.output, run_id, dump_files(files, source.servers)
        )
    else:
        inputs = source.catalog, source.servers, source.rows, files
        tables = backup.run_backup(*inputs, args.output, run_id)
    _print_counts(tables.totals.read(), "status")
    return tables.servers_in_trouble() > 0


@_register_job(
    "live-backup",
    SERVERS_OPTION,
    OUTPUT_OPTION,
    AS_OF_OPTION,
    _option("--data", "a fleet folder whose inventory is searched for orphaned dumps"),
)
def _run_live_backup(spark: SparkSession, args: Namespace) -> bool:
    """Export databases from live MySQL servers. Exit 1 if an export or listing fails."""
    fleet = Fleet(spark, args.data)
    dumps = (
        dump_files(fleet["file_entries"], fleet["fleet_servers"]) if args.data else None
    )
    source = fetch_databases(spark, args.servers, args.as_of)
    tables = backup.run_table_backup(
        source, args.output, _make_run_id(args.as_of), dumps
    )
    _print_counts(tables.totals.read(), "status")
    return tables.servers_in_trouble() > 0


@_register_job(
    "restore",
    _option("--backups", "the output folder of a backup job", required=True),
    _option("--server", "the server", required=True),
    _option("--database", "the database", required=True),
    _option(
        "--table", "one table of a typed or live backup, to get it with its own columns"
    ),
    _option(
        "--column",
        "one member of that table, of any backup, to get just its JSON values",
    ),
    _option(
        "--misfits", "get the values that fit no declared column", action="store_true"
    ),
    _option("--output", "a new folder for the rows, as Parquet", required=True),
)
def _run_restore(spark: SparkSession, args: Namespace) -> None:
    """Restore a database, table or column from its published export."""
    store = TableExportStore(spark, args.backups)
    database_key = (args.server, args.database)
    if args.column and not args.table:
        raise ValueError("--column needs --table")
    if args.misfits:
        restored = store.restore_misfits(*database_key)
    elif args.column:
        restored = store.restore_column(*database_key, args.table, args.column)
    elif args.table:
        restored = store.restore_table(*database_key, args.table)
    else:
        restored = store.restore(*database_key)
    restored.write.parquet(args.output)


@_register_job(
    "retention",
    DATA_OPTION,
    OUTPUT_OPTION,
    AS_OF_OPTION,
    _option(
        "--days", "keep backups for this many whole days", type=_parse_int, default=365
    ),
    _option("--root", "the folder of the vhosts", default=VHOSTS_ROOT),
    _option(
        "--dry-run", "write the manifest and change nothing else", action="store_true"
    ),
)
def _run_retention(spark: SparkSession, args: Namespace) -> bool:
    """Write the deletion manifest for expired site backups. Exit 1 on read errors."""
    fleet = Fleet(spark, args.data)
    policy = RetentionPolicy(args.as_of, args.days, args.root)
    inputs = fleet.inventory(), fleet["fleet_servers"]
    outcomes = retention.run_retention(*inputs, args.output, policy, args.dry_run)
    _print_counts(outcomes, "outcome")
    incomplete = outcomes.filter("n_unread > 0")
    for server in incomplete.toLocalIterator():
        print(
            f"{server.server}: {server.n_unread} unread, starting with {server.first_unread!r}"
        )
    return not incomplete.isEmpty()


@_register_job("scorecard", DATA_OPTION, OUTPUT_OPTION, AS_OF_OPTION)
def _run_scorecard(spark: SparkSession, args: Namespace) -> None:
    """Write the daily per-server summary of all checks."""
    scorecard.write_scorecard(Fleet(spark, args.data), args.output, args.as_of)


@_register_job(
    "stream",
    _option(
        "name",
        "what to keep current",
        choices=["alerts", "health", "compliance", "verdicts"],
    ),
    DATA_OPTION,
    OUTPUT_OPTION,
    PROFILE_OPTION,
    THREATS_OPTION,
    _option(
        "--every", "seconds between batches; without it, catch up and end", type=float
    ),
    _option("--files-per-batch", "the most new files in one batch", type=_parse_int),
    _option("--bytes-per-batch", "or the most bytes of them", type=_parse_int),
)
def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Stream new files from a table's directory, resuming from the last checkpoint."""
    fleet = Fleet(spark, args.data)
    output = args.output
    interval = timedelta(seconds=args.every) if args.every else None

    def read_stream(table: str) -> DataFrame:
        return fleet.stream(table, args.files_per_batch, args.bytes_per_batch)

    if args.name == "alerts":
        if not (args.files_per_batch or args.bytes_per_batch):
            catch_up(fleet, output, fleet["watchlist"])
            if interval is None:
                return
        query = monitor_polls(
            read_stream("setting_polls"), output, fleet["watchlist"], interval
        )
    elif args.name == "health":
        query = track_poll_health(read_stream("setting_polls"), output, interval)
    elif args.name == "compliance":
        targets = fleet["scan_targets"]
        profile = PROFILES[args.profile]
        query = track_compliance(
            read_stream("http_captures"), targets, output, profile, interval
        )
    else:
        servers = fleet["fleet_servers"]
        threats = _load_threats(fleet, args)
        query = track_verdicts(
            read_stream("file_entries"), servers, threats, output, interval
        )
    query.awaitTermination()


@_register_job("leftovers", OUTPUT_OPTION)
def _run_leftovers(spark: SparkSession, args: Namespace) -> None:
    """Print the superseded directories in a stopped job's output that are safe to delete."""
    for directory in superseded_folders(spark, args.output):
        print(directory)


@_register_job(
    "query",
    _option("name", "one of: %(choices)s", choices=all_queries(), metavar="NAME"),
    DATA_OPTION,
    AS_OF_OPTION,
    _option(
        "--output", "a new folder for all rows, as Parquet; without it, show the first"
    ),
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    query = all_queries()[args.name]
    kwargs = (
        {"as_of": args.as_of} if "as_of" in inspect.signature(query).parameters else {}
    )
    result = query(spark, args.data, **kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetwarden", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
        subparser.set_defaults(job=job, as_of=datetime.now(UTC).replace(microsecond=0))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified on the command line and return the exit code."""
    args = _build_parser().parse_args(argv)
    return 1 if args.job(build_session(), args) else 0
