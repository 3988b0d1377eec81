"""Empty-input tests for queries that iterate, train a model or read back their own output."""

import pytest

from fleetwarden.queries.catalog import all_queries
from tests.support import write_fleet


@pytest.mark.parametrize(
    "name",
    [
        "http_audit_windows",
        "audit_profile_clusters",
        "script_load_closure",
        "config_size_quantiles",
        "dropper_near_copies",
        "unusual_site_ranking",
        "shared_secret_groups",
        "c2_related_hosts",
        "malicious_php_scores",
        "poll_health_stream",
        "export_restore_check",
        "live_database_export",
        "issue_register",
        "infection_timeline",
        "signature_matches",
        "stray_secrets",
        "signature_backtest",
        "exported_addresses",
        "live_setting_state",
        "audit_refetch_plan",
        "alert_outbox_stream",
        "outage_alerts",
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert all_queries()[name](spark, write_fleet(tmp_path)).collect() == []
