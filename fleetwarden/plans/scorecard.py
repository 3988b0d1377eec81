"""Daily scorecard job, which runs every check and stores one row per server and date."""

from datetime import datetime

from pyspark.sql import functions as F

from fleetwarden.functions.times import to_utc
from fleetwarden.operators.audit.findings import latest_compliance
from fleetwarden.operators.audit.requests import requested_audits
from fleetwarden.operators.backups import databases as dbs
from fleetwarden.operators.backups.retention import RetentionPolicy, expired_backups
from fleetwarden.operators.monitor.polls import latest_state
from fleetwarden.operators.overview import server_scorecard
from fleetwarden.operators.sweep.clues import COMPROMISE_INDICATORS
from fleetwarden.operators.sweep.threats import Threats
from fleetwarden.operators.sweep.verdicts import site_states
from fleetwarden.sources.fleet import Fleet
from fleetwarden.sources.store import Table

SCORECARD_SCHEMA = (
    "server string, n_compromised bigint, n_failing_targets bigint, n_disabled bigint, "
    "n_unprotected_dbs bigint, reclaimable_bytes bigint, scorecard_date date"
)


def write_scorecard(fleet: Fleet, output: str, as_of: datetime) -> Table:
    """Write the scorecard, overwriting only the partition for the UTC date of `as_of`."""
    files = fleet["file_entries"]
    servers = fleet["fleet_servers"]
    threats = Threats.from_table(fleet["threat_list"])
    databases = dbs.classify_databases(fleet["db_catalog"], servers)
    dumps = dbs.dump_files(files, servers)
    scorecard = server_scorecard(
        servers,
        sites=site_states(files, servers, threats, ("site", *COMPROMISE_INDICATORS)),
        audits=latest_compliance(
            requested_audits(fleet["scan_targets"]), fleet["http_captures"]
        ),
        settings=latest_state(fleet["setting_polls"]),
        coverage=dbs.dump_coverage(dumps, databases, as_of),
        expired=expired_backups(files, RetentionPolicy(as_of)),
        orphans=dbs.orphan_dumps(dumps, databases),
    )
    day = to_utc(as_of).date()
    table = Table(
        fleet.spark,
        f"{output}/scorecards",
        SCORECARD_SCHEMA,
        partition_by="scorecard_date",
    )
    table.replace(
        scorecard.withColumn("scorecard_date", F.lit(day)), partitions=[day.isoformat()]
    )
    return table
