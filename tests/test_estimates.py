"""Validate approximate and ML queries against error bounds or holdout accuracy."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwarden.operators.audit.scripts import script_host_reach
from fleetwarden.operators.sweep.ranking import unusual_site_ranking
from fleetwarden.operators.sweep.sites import config_size_quantiles
from fleetwarden.operators.sweep.verdicts import CLEAN
from fleetwarden.plans.scoring import run_scoring
from fleetwarden.queries import audit, sweep
from fleetwarden.queries.statements import statement
from fleetwarden.sources.fleet import Fleet
from tests.support import (
    LINUX_SERVER,
    NOW,
    ROOT,
    file_row,
    make_df,
    collect_sorted_rows,
    run_sql,
    write_fleet,
)

HOLDOUT_START = NOW - sweep.HELD_OUT_PERIOD
# Sites with a file that calls a function found mostly in files analysts labeled malicious. These
# labels are not an input to the ranking.
SITES_WITH_PAYLOAD_SQL = f"""
WITH calls AS (
    SELECT DISTINCT server, path, unnest(regexp_extract_all(content, '(\\w+)\\(', 1)) AS name
    FROM file_entries
), typical AS (
    SELECT name FROM calls JOIN file_reviews USING (server, path)
    GROUP BY name HAVING count(malicious) >= 20 AND avg(malicious::INT) >= 0.75
)
SELECT DISTINCT s.server, site_dir
FROM calls c JOIN typical USING (name)
JOIN ({statement("discover_sites")}) s ON s.server = c.server AND starts_with(path, site_dir || '/')
"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(name, data_dir):
    return run_sql(statement(name), data_dir).to_pylist()


def area_under_roc(scores, is_positive):
    positives = scores[is_positive].to_numpy()
    negatives = scores[~is_positive].to_numpy()
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_script_host_reach_approximates_exact_counts(spark, data_dir):
    exact_counts = {
        row["host"]: row for row in run_exact_query("exact_script_host_reach", data_dir)
    }
    estimates = collect_sorted_rows(audit.script_host_reach(spark, data_dir))
    assert [host for host, *_ in estimates] == sorted(exact_counts) != []
    for host, n_references, n_targets, n_scripts in estimates:
        assert n_references == exact_counts[host]["n_references"]
        assert n_targets == pytest.approx(
            exact_counts[host]["n_targets"], rel=0.05, abs=2
        )
        assert n_scripts == pytest.approx(
            exact_counts[host]["n_scripts"], rel=0.05, abs=2
        )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    ids_df = spark.range(300_000)
    references = ids_df.selectExpr(
        "string(id % 70000) as target", "'http://cdn/' || id as url"
    )
    ((_, n_references, n_targets, n_scripts),) = collect_sorted_rows(
        script_host_reach(references)
    )
    assert n_references == 300_000
    assert (n_targets, n_scripts) == pytest.approx((70_000, 300_000), rel=0.05)

    configs = ids_df.selectExpr(
        "'web' server",
        f"'{ROOT}/' || id || '/wp-config.php' path",
        "'file' kind",
        "id size_bytes",
    )
    quantiles = config_size_quantiles(
        configs, make_df(spark, "fleet_servers", [LINUX_SERVER])
    )
    expected = pytest.approx((150_000, 270_000, 297_000), abs=3000)
    assert collect_sorted_rows(quantiles, "p50", "p90", "p99") == [expected, expected]


def test_config_size_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    sizes_by_group = defaultdict(list)
    for row in run_exact_query("site_configs", data_dir):
        if row["kind"] == "file" and row["size_bytes"] is not None:
            sizes_by_group["server", row["server"]].append(row["size_bytes"])
            sizes_by_group["fleet", None].append(row["size_bytes"])
    estimates = collect_sorted_rows(sweep.config_size_quantiles(spark, data_dir))
    assert len(estimates) == len(sizes_by_group)
    for level, server, n, n_over_limit, *quantiles in estimates:
        sizes = sorted(sizes_by_group[level, server])
        assert (n, n_over_limit) == (len(sizes), sum(size > 8000 for size in sizes))
        for q, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((q - 0.01) * n), 1)
            max_rank = math.ceil((q + 0.01) * n)
            assert value in sizes[min_rank - 1 : max_rank]


def test_near_duplicates_match_brute_force_comparison(spark, data_dir):
    expected_pairs = {
        tuple(row.values()) for row in run_exact_query("dropper_similarities", data_dir)
    }
    actual = collect_sorted_rows(sweep.dropper_near_copies(spark, data_dir))
    assert (
        [row[:2] for row in actual]
        == sorted({pair[:2] for pair in expected_pairs})
        != []
    )
    assert set(actual) <= expected_pairs


def test_clusters_explain_sufficient_profile_variance(spark, data_dir):
    failed_rules = defaultdict(set)
    for row in run_exact_query("audit_findings", data_dir):
        if row["severity"] != "ERROR":
            rules = failed_rules[row["target"], row["scan_id"]]
            rules |= {row["rule"]} if row["severity"] == "FAIL" else set()
    latest_profiles = {
        site: (scan, " ".join(sorted(failed_rules[site, scan])))
        for site, scan in sorted(failed_rules)
    }
    result = audit.audit_profile_clusters(spark, data_dir).toPandas()
    assert sorted(zip(result.target, zip(result.scan_id, result.profile))) == sorted(
        latest_profiles.items()
    )

    vectors = result.profile.str.get_dummies(" ")
    squared_distances = (
        (vectors - vectors.groupby(result.cluster).transform("mean")) ** 2
    ).sum(axis=1)
    assert np.allclose(result.distance, squared_distances)
    assert result.cluster.between(0, 7).all()
    assert result.groupby("profile").cluster.nunique().max() == 1
    assert (
        squared_distances.sum()
        <= 0.6 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    )


def test_scores_rank_holdout_files_without_label_leakage(spark, sample_dir, tmp_path):
    scores = sweep.malicious_php_scores(spark, sample_dir).toPandas()
    contents = (
        run_sql(statement("php_files"), sample_dir).to_pandas().dropna(subset="content")
    )
    joined = scores.merge(contents, on=["server", "path"])
    assert len(joined) == len(scores) == len(contents)
    assert scores.score.between(0, 1).all()
    assert joined.groupby("content").score.nunique().max() == 1

    holdout = scores[scores.split == "test"]
    auc = area_under_roc(holdout.score, holdout.label.astype(bool))
    assert auc >= 0.85

    fleet = Fleet(spark, sample_dir)
    flipped_label = F.col("malicious") != (F.col("reviewed_at") >= HOLDOUT_START)
    reviews = fleet["file_reviews"].withColumn("malicious", flipped_label)
    rerun_tables = run_scoring(fleet["file_entries"], reviews, tmp_path, HOLDOUT_START)
    assert np.allclose(
        sorted(rerun_tables.scores.read().toPandas().score), sorted(scores.score)
    )
    assert rerun_tables.quality.read().first().area_under_roc == pytest.approx(
        1 - auc, abs=1e-3
    )


def test_single_class_training_set_yields_neutral_scores(spark, tmp_path):
    files = [file_row(f"/{name}.php", name) for name in "abcc"] + [
        file_row("/d.php"),
        file_row("/e.PHP", "e"),
    ]
    before_holdout = HOLDOUT_START - timedelta(microseconds=1)
    reviews = [
        (1, "web", "/a.php", before_holdout, False),
        (2, "web", "/a.php", before_holdout, True),
        (3, "web", "/a.php", HOLDOUT_START, None),
        (4, "web", "/b.php", HOLDOUT_START, False),
        (5, "web", "/d.php", before_holdout, False),
    ]
    inputs = make_df(spark, "file_entries", files), make_df(
        spark, "file_reviews", reviews
    )
    assert collect_sorted_rows(
        run_scoring(*inputs, tmp_path, HOLDOUT_START).scores.read()
    ) == [
        ("web", "/a.php", "train", True, 0.5),
        ("web", "/b.php", "test", False, 0.5),
        ("web", "/c.php", "unlabelled", None, 0.5),
    ]


def test_sites_with_injected_files_rank_first(spark, tmp_path):
    sites = [
        {"wp-config.php": f"{n}", "index.php": "a", "wp-admin/b.php": "b"}
        for n in range(12)
    ]
    sites[0] |= {
        "wp-content/uploads/.x.php": "x",
        "wp-admin/b.php": "function a() { odd(); }",
    }
    sites[1] |= {"helper.php": None}
    sites[2] |= {"wp-comments-posts.php": "x"}
    files = [
        file_row(f"{ROOT}/{n}/{name}", site[name])
        for n, site in enumerate(sites)
        for name in site
    ]
    data_dir = write_fleet(
        tmp_path, file_entries=files * 2, fleet_servers=[LINUX_SERVER]
    )
    ranking = collect_sorted_rows(
        sweep.unusual_site_ranking(spark, data_dir), "rank", "site_dir", "reasons"
    )
    assert ranking[:2] == [
        (1, f"{ROOT}/0", "altered_core=1 code_among_uploads=1 hidden=1 rare_calls=1"),
        (2, f"{ROOT}/1", "foreign_to_core=1 unreadable=1"),
    ]
    assert [(rank, reasons) for rank, _, reasons in ranking[2:]] == [(3, "")] * 9


def test_compromised_sites_rank_high_when_their_verdicts_are_held_out(
    spark, sample_dir
):
    verdicts = sweep.site_verdicts(spark, sample_dir)
    masked_verdicts = verdicts.withColumn("verdict", F.lit(CLEAN))
    ranking = unusual_site_ranking(
        Fleet(spark, sample_dir)["file_entries"], masked_verdicts
    ).toPandas()
    assert (ranking["rank"] == ranking.score.rank(method="min", ascending=False)).all()
    ranking = ranking.merge(verdicts.toPandas(), on=["server", "site_dir"])
    assert area_under_roc(ranking.score, ranking.compromised) >= 0.7


def test_top_quintile_of_clean_sites_has_at_least_2x_payload_lift(spark, sample_dir):
    infected_sites = {
        tuple(row.values())
        for row in run_sql(SITES_WITH_PAYLOAD_SQL, sample_dir).to_pylist()
    }
    ranking = collect_sorted_rows(
        sweep.unusual_site_ranking(spark, sample_dir), "rank", "server", "site_dir"
    )
    has_payload = [
        (server, site_dir) in infected_sites for _, server, site_dir in ranking
    ]
    assert np.mean(has_payload[: len(ranking) // 5]) >= 2 * np.mean(has_payload) > 0
