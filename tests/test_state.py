"""Tests for KeyedState: correctness against a reference dict, and per-batch reads and rewrites."""

from random import Random

import pytest

from fleetwarden.sources import state as state_module
from fleetwarden.sources.state import KeyedState
from tests.support import (
    Stopped,
    measuring,
    collect_sorted_rows,
    stopping_before_commit_of,
)

SCHEMA = "area string, id bigint, version bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(1)


def make_range_df(spark, *bounds, version=0):
    return spark.range(*bounds).selectExpr(
        "'a' area", "int(id) id", f"{version} version"
    )


def test_all_write_modes_match_reference_dict_across_bucket_splits(
    spark, tmp_path, rows, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(
        state_module, "buckets_for", lambda n: 1 << (int(n) // 12).bit_length()
    )
    state = KeyedState(
        spark, tmp_path / "odd [1]", SCHEMA, ["area", "id"], within="area"
    )
    rng, expected, bucket_counts = Random(1), {}, []
    write_modes = [
        (state.upsert, lambda old, new: new),
        (state.insert_new, lambda old, new: old),
        (lambda batch_df: state.upsert_newer(batch_df.union(batch_df), "version"), max),
    ]
    for write, resolve_conflict in write_modes * 2:
        batch = {
            (rng.choice(["a", "A/é"]), rng.randrange(40)): rng.randrange(9)
            for _ in range(20)
        }
        write(rows(*[(*key, version) for key, version in batch.items()]))
        expected |= {
            key: resolve_conflict(expected.get(key, new), new)
            for key, new in batch.items()
        }
        assert collect_sorted_rows(state.read()) == sorted(
            (*key, value) for key, value in expected.items()
        )
        bucket_counts.append(state.n_buckets)
    assert (
        bucket_counts == sorted(bucket_counts) and bucket_counts[0] < bucket_counts[-1]
    )


def test_upsert_rewrites_only_affected_buckets_and_read_does_not_shuffle(
    spark, tmp_path, rows
):
    state = KeyedState(spark, tmp_path / "state", SCHEMA, ["id"])
    state.upsert(make_range_df(spark, 100_000))
    files_before = set(state.read().inputFiles())
    with measuring(spark) as metrics:
        state.upsert_newer(rows(("a", 7, 1)), "version")
    assert len(files_before) == state.n_buckets == 64
    assert (
        len(files_before - set(state.read().inputFiles()))
        == len(state.table.superseded())
        == 1
    )
    assert metrics.rows_read < 2000
    assert ("a", 7, 1) in collect_sorted_rows(
        state.read_around(make_range_df(spark, 7, 8))
    )
    with measuring(spark) as metrics:
        assert len(collect_sorted_rows(state.read())) == 100_000
    assert metrics.rows_shuffled == 0


def pages(spark, *bounds, version=0):
    return make_range_df(spark, *bounds, version=version).selectExpr(
        "*", "sha2(string(id), 512) body"
    )


def test_upsert_without_bucket_split_reads_existing_rows_once(spark, tmp_path):
    state = KeyedState(spark, tmp_path, f"{SCHEMA}, body string", ["id"])
    state.upsert_newer(pages(spark, 5000), "version")
    with measuring(spark) as metrics:
        state.upsert_newer(pages(spark, 4500, 5500, version=1), "version")
    assert metrics.rows_read < 5000 + 1000 + 100
    assert collect_sorted_rows(state.read().groupBy("version").count()) == [
        (0, 4500),
        (1, 1000),
    ]


def test_buckets_split_as_state_grows_but_not_for_batch_of_small_rows(spark, tmp_path):
    state = KeyedState(spark, tmp_path, f"{SCHEMA}, body string", ["id"])
    state.upsert_newer(pages(spark, 3000), "version")
    state.upsert_newer(
        make_range_df(spark, 100, version=1).selectExpr("*", "'' body"), "version"
    )
    assert state.n_buckets == 2
    for start_id in (3000, 6000, 9000):
        state.upsert_newer(pages(spark, start_id, start_id + 3000), "version")
    assert (state.n_buckets, state.read().count()) == (8, 12_000)


def test_upsert_keeps_latest_row_with_null_keys_and_replayed_or_empty_batches(
    spark, tmp_path, rows
):
    state = KeyedState(spark, tmp_path, SCHEMA, ["area", "id"], within="area")
    batch = [(None, 1, 2), (None, 1, 2), ("", None, 1), ("a", 1, 5)]
    for values in [
        [],
        [(None, None, None)],
        batch,
        [("", None, 3), ("a", 1, 4)],
        [],
        batch,
    ]:
        state.upsert_newer(rows(*values), "version")
    expected = [(None, None, None), (None, 1, 2), ("", None, 3), ("a", 1, 5)]
    assert collect_sorted_rows(state.read()) == collect_sorted_rows(rows(*expected))


def test_interrupted_bucket_split_leaves_state_unchanged(spark, tmp_path, rows):
    state = KeyedState(spark, tmp_path / "state", SCHEMA, ["id"])
    state.upsert(make_range_df(spark, 3))
    with stopping_before_commit_of("state"), pytest.raises(Stopped):
        state.upsert(make_range_df(spark, 9000, version=5))
    state.upsert(rows(("a", 1, 1)))
    state.upsert(rows())
    assert state.n_buckets == 1
    assert collect_sorted_rows(state.read(), "version") == [(0,), (0,), (1,)]


def test_rewrite_can_empty_affected_buckets_but_not_write_to_others(
    spark, tmp_path, rows
):
    state = KeyedState(spark, tmp_path, SCHEMA, ["area", "id"], within="area")
    state.upsert(rows(("a", 1, 0), ("b", 1, 0)))
    with pytest.raises(Exception, match="outside the touched buckets"):
        state.rewrite(rows(("a", 1, 0)), lambda existing_df: rows(("b", 2, 0)))
    state.rewrite(rows(("a", 1, 0)), lambda existing_df: existing_df.filter("id < 0"))
    assert collect_sorted_rows(state.read()) == [("b", 1, 0)]
