"""Compare each query that has a SQL equivalent with its reference SQL on two fleet datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetwarden.queries.catalog import all_queries
from fleetwarden.queries.statements import statement, statement_names
from tests.support import CLUSTER_LIKE_CONF, assert_matches_sql

QUERIES = all_queries()
STATEMENTS = {name: name for name in statement_names() if name in QUERIES} | {
    "http_audit": "audit_findings",
    "compliance_summary_stream": "compliance_summary",
    "site_verdicts_stream": "site_verdicts",
    "setting_transitions_stream": "on_time_transitions",
    "live_setting_state": "latest_setting_state",
    "alert_outbox": "replayed_messages",
    "alert_outbox_stream": "streamed_messages",
    "poll_health_stream": "hourly_poll_health",
    "database_backup_run": "backup_summary",
    "export_databases": "export_outcomes",
    "backup_retention_run": "retention_summary",
}
FREE_TEXT_COLUMNS = {
    "http_audit": ["advice"],
    "audit_report": ["advice"],
    "alert_outbox": ["alert_id", "body"],
    "alert_outbox_stream": ["alert_id"],
    "export_databases": ["error"],
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Run the selected comparisons concurrently, since each one uses only a single core."""
    cluster_session = spark.newSession()
    for key, value in CLUSTER_LIKE_CONF.items():
        cluster_session.conf.set(key, value)
    fleets = {
        "sample": (spark, sample_dir),
        "edge_cases": (cluster_session, awkward_dir),
    }

    def compare_with_sql(name, fleet):
        session, data_dir = fleets[fleet]
        result_df = QUERIES[name](session, data_dir)
        sql = statement(STATEMENTS[name])
        return assert_matches_sql(
            result_df, sql, data_dir, FREE_TEXT_COLUMNS.get(name, ())
        )

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(5)
    yield {
        item.name: pool.submit(compare_with_sql, **item.callspec.params)
        for item in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("fleet", ["sample", "edge_cases"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(request, comparisons, name, fleet):
    n_rows = comparisons[request.node.name].result()
    assert (
        n_rows > 0
    ), f"{name} has no rows on the {fleet} fleet, so nothing was compared"
