"""Scalability tests for scans, shuffle volume and data skew (one key with a third of all rows)."""

import re
from functools import partialmethod
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from fleetwarden.operators.audit.requests import prefilter_captures
from fleetwarden.operators.bloom import bloom_cascade_predicate
from fleetwarden.operators.keyed import lookup_join
from fleetwarden.operators.monitor.history import disabled_periods
from fleetwarden.operators.monitor.polls import TIMELINE, setting_transitions
from fleetwarden.operators.ordered import ChunkedOrder
from fleetwarden.operators.sweep.classifier import train_model
from fleetwarden.plans.exports import ExportStore
from fleetwarden.queries.catalog import all_queries
from fleetwarden.sources.scratch import materialize
from fleetwarden.sources.server_files import write_server_files
from tests.awkward_fleet import generate_edge_case_polls
from tests.support import make_df, measuring, collect_sorted_rows, settings

# Generates 1 KB of incompressible text per row.
NOISE_EXPR = (
    "array_join(transform(sequence(1, 16), n -> sha2(id || '-' || n, 256)), '')"
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_column_scans(plan, column):
    return len(re.findall(rf"ReadSchema: struct<[^\n]*\b{column}:", plan))


@pytest.mark.parametrize(
    ("name", "text_scans"),
    [
        ("compliance_summary", {"body": 1, "raw_headers": 1}),
        ("compliance_summary_windows", {"body": 0, "raw_headers": 1}),
        ("sourcebuster_findings", {"body": 1, "raw_headers": 0}),
        ("audit_plan", {"body": 0, "raw_headers": 0}),
        ("site_verdicts", {"content": 1}),
        ("backdoor_modules", {"content": 0}),
        ("dropper_files", {"content": 0}),
        ("dump_coverage", {"content": 0}),
        ("retention_summary", {"content": 0}),
        ("directory_usage", {"content": 0}),
    ],
)
def test_large_text_columns_are_scanned_at_most_once(
    spark, sample_dir, name, text_scans
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        plan = get_final_plan(all_queries()[name](spark, sample_dir))
    assert {
        column: count_column_scans(plan, column) for column in text_scans
    } == text_scans
    assert not re.search(
        "CartesianProduct|NestedLoop|Broadcast|Python|SinglePartition", plan
    )


def max_partition_fraction(rows):
    sizes = [
        n for _, n in collect_sorted_rows(rows.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def crowded(spark):
    """Yield a skewed DataFrame in which a third of the rows share one key."""
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield spark.range(30_000).withColumn(
            "key", F.expr("if(id % 3 = 0, -1, id % 999)")
        )


def test_lookup_join_salts_hot_key_and_preserves_all_rows(crowded):
    counts_df = crowded.filter("key != 1").groupBy("key").count()
    joined_df = lookup_join(
        crowded, counts_df, ["key"], "left", spread_by=["id"], salts=32
    )
    assert max_partition_fraction(crowded.join(counts_df, "key")) > 1 / 3
    assert max_partition_fraction(joined_df.filter("count > 0")) < 1 / 6
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        crowded.join(counts_df, "key", "left")
    )


@pytest.mark.parametrize(
    "millis",
    ["id * 60000", "id", "if(id < 29000, id, id * 60000)", "0"],
    ids=["long history", "dense history", "burst", "equal times"],
)
def test_hot_domain_sort_is_distributed_across_tasks(crowded, millis):
    polls_df = crowded.selectExpr(
        "id as seq",
        "'web' as server",
        "key as domain",
        f"timestamp_millis({millis}) as ts",
    )
    chunked_df = TIMELINE.cut(polls_df, rows_per_chunk=200)
    assert (
        150
        < max(
            collect_sorted_rows(chunked_df.groupBy("domain", "chunk").count(), "count")
        )[0]
        < 400
    )
    numbered_df = TIMELINE.running(chunked_df, "n", "sum", F.lit(1))
    assert max_partition_fraction(numbered_df.filter("n > 0")) < 1 / 6
    expected = [(3 * n, n + 1) for n in range(10_000)]
    assert (
        collect_sorted_rows(numbered_df.filter("domain = -1"), "seq", "n") == expected
    )


@pytest.mark.parametrize("operator", [setting_transitions, disabled_periods])
def test_results_are_independent_of_chunk_size(spark, monkeypatch, operator):
    polls_df = make_df(spark, "setting_polls", generate_edge_case_polls(Random(1)))
    expected = collect_sorted_rows(operator(polls_df))
    monkeypatch.setattr(
        ChunkedOrder, "cut", partialmethod(ChunkedOrder.cut, rows_per_chunk=4)
    )
    assert collect_sorted_rows(operator(polls_df)) == expected != []


def test_report_sorted_in_parts_preserves_global_order(spark, tmp_path):
    lines_df = spark.range(5000).selectExpr(
        "if(id > 0, 'a', 'b') server", "-id n", "string(id) line"
    )
    write_server_files(lines_df, f"{tmp_path}/out", ["n"], lines_per_part=100)
    (report_path,) = Path(tmp_path).glob("out/host=a/*.txt")
    assert report_path.read_text() == "".join(f"{n}\n" for n in range(4999, 0, -1))


def test_bloom_cascade_is_exact_with_undersized_filters(spark, monkeypatch):
    monkeypatch.setattr("fleetwarden.operators.bloom.MAX_WORDS", 64)
    ids_df = spark.range(3000)
    keys_df = ids_df.filter("id % 4 = 0")
    excluded_df = ids_df.filter("id % 4 > 0")
    assert bloom_cascade_predicate(keys_df, excluded_df, levels=1) is None
    assert collect_sorted_rows(
        ids_df.filter(bloom_cascade_predicate(keys_df, excluded_df))
    ) == collect_sorted_rows(keys_df)


def test_export_colocates_database_rows_without_shuffling_payload(spark, tmp_path):
    columns = (
        "'web' server",
        "'db' || (id div 100) db_name",
        "'t' table_name",
        "id row_id",
    )
    df = spark.range(0, 4000, 1, 8).selectExpr(
        *columns, "now() written_at", f"{NOISE_EXPR} payload"
    )
    df = materialize(df, "test")
    store = ExportStore(spark, tmp_path)
    with measuring(spark) as metrics:
        store.export(
            df.select("server", "db_name").distinct().filter("db_name != 'db3'"), df, 1
        )
    assert 0 < metrics.bytes_shuffled < 100_000
    assert store.restore_all().count() == 3900
    assert (
        store.restore("web", "db7").select(F.input_file_name()).distinct().count() == 1
    )


def test_training_shuffles_only_labelled_texts_and_converges(spark):
    php_df = materialize(
        spark.range(4000).selectExpr(
            "'web' server", "id path", f"{NOISE_EXPR} content"
        ),
        "t",
    )
    labels_df = spark.range(20).selectExpr(
        "'web' server", "id path", "'train' split", "id < 9 label"
    )
    with measuring(spark) as metrics:
        *_, previous_loss, final_loss = train_model(
            php_df, labels_df
        ).summary.objectiveHistory
    assert metrics.rows_shuffled < 1000
    assert final_loss == pytest.approx(previous_loss, rel=1e-3)


def test_captures_are_prefiltered_to_selected_audits(spark):
    captures_df = spark.range(3000).selectExpr(
        "string(id % 3) scan_id", "string(id div 3) target"
    )
    selected_df = captures_df.filter(
        "scan_id = '2' OR (scan_id = '1' AND target = '7')"
    )
    assert 1001 <= prefilter_captures(selected_df, captures_df).count() < 1010
