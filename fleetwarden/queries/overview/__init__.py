"""Summary queries that combine results from all checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetwarden.operators import overview
from fleetwarden.operators.audit.findings import latest_compliance
from fleetwarden.operators.audit.requests import requested_audits, with_reachability
from fleetwarden.operators.monitor.polls import latest_state
from fleetwarden.plans.scorecard import write_scorecard
from fleetwarden.queries import sweep
from fleetwarden.sources.fleet import DEFAULT_AS_OF, Fleet
from fleetwarden.sources.scratch import scratch_folder


def server_scorecard(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each server's daily scorecard of breaches, failed audits, outages and backup gaps."""
    table = write_scorecard(
        Fleet(spark, data_dir), scratch_folder(spark, "scorecard"), as_of
    )
    return table.read().drop("scorecard_date")


def domain_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hosted domain's sweep, audit and monitor state, null where no check covers it."""
    fleet = Fleet(spark, data_dir)
    audits = requested_audits(fleet["scan_targets"])
    captures = fleet["http_captures"]
    reachable = with_reachability(audits, captures).filter("reachable")
    return overview.domain_overview(
        fleet["panel_domains"],
        fleet["fleet_servers"],
        verdicts=sweep.site_verdicts(spark, data_dir),
        compliance=latest_compliance(reachable, captures),
        settings=latest_state(fleet["setting_polls"]),
    )


def directory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recursive disk usage of every directory on each server."""
    return overview.directory_usage(Fleet(spark, data_dir)["file_entries"])
