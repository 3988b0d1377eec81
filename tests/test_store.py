"""Tests for table storage and the scratch directory."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from fleetwarden.sources.folders import Folder
from fleetwarden.sources.scratch import materialize, scratch_folder
from fleetwarden.sources.store import Commits, Table
from tests.support import Stopped, collect_sorted_rows, stopping_before_commit_of

SCHEMA = "area string, name string, n bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(1)


def test_missing_table_reads_as_empty(spark, tmp_path):
    table = Table(spark, tmp_path / "t", SCHEMA)
    assert not table.exists()
    assert table.read().columns == ["area", "name", "n"]
    assert table.read().isEmpty()


def test_uncommitted_write_is_not_visible(spark, tmp_path, rows):
    table = Table(spark, tmp_path / "odd [1] {x} %20" / "t", SCHEMA)
    table.replace(rows(("a", "x", 1)))
    with stopping_before_commit_of("t"), pytest.raises(Stopped):
        table.replace(rows(("a", "x", 2)))
    assert collect_sorted_rows(table.read(), "n") == [(1,)]
    table.replace(table.read().selectExpr("area", "name", "n + 2 as n"))
    assert collect_sorted_rows(table.read(), "n") == [(3,)]


def test_supports_arbitrary_partition_values(spark, tmp_path, rows):
    table = Table(spark, tmp_path, SCHEMA, partition_by="area")
    areas = ["", "..", "A", "a", "a/b=c", "é" * 300]
    table.replace(rows(*[(area, "x", 1) for area in areas]))
    table.replace(
        rows(("A", "x", 2)), partitions=table.partitions_of(rows(("..", "x", 0)))
    )
    expected = {"": 1, "A": 2, "a": 1, "a/b=c": 1, "é" * 300: 1}
    assert dict(collect_sorted_rows(table.read(), "area", "n")) == expected


def test_write_once_does_not_overwrite_existing_partition(spark, tmp_path, rows):
    table = Table(spark, tmp_path, SCHEMA, partition_by="area")
    for n, area in enumerate(["first", "second-one", "first", "second-one"]):
        table.write_once(area, rows((area, "x", n)))
    assert collect_sorted_rows(table.read(), "n") == [(0,), (1,)]
    assert table.last_note() == "second-one"


def test_replaced_partition_is_listed_for_deletion(spark, tmp_path, rows):
    table = Table(spark, tmp_path, SCHEMA, partition_by="area")
    table.replace(rows(("a", "x", 1), ("b", "x", 1)))
    assert table.superseded() == []
    table.replace(rows(("a", "x", 2)))
    (superseded_dir,) = table.superseded()
    assert "part=a/batch=00000001" in superseded_dir
    assert not any(superseded_dir in file for file in table.read().inputFiles())


def test_rows_are_sorted_within_each_file(spark, tmp_path):
    table = Table(
        spark, tmp_path, "area int, n int", partition_by="area", sort_by=["n"]
    )
    table.replace(spark.range(0, 99, 1, 1).selectExpr("int(id % 2) area", "hash(id) n"))
    values_per_file = [
        pq.ParquetFile(file).read()["n"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert len(values_per_file) == 2 and all(
        values == sorted(values) for values in values_per_file
    )


def test_directory_listings_do_not_grow_with_commit_history(
    spark, tmp_path, rows, monkeypatch
):
    original_find = Folder.find_backwards
    listings = []

    def measure_max_listing_size(area):
        listings.clear()
        with monkeypatch.context() as patch:
            patch.setattr(
                Folder,
                "find_backwards",
                lambda *args: listings.append([*original_find(*args)])
                or original_find(*args),
            )
            table = Table(spark, tmp_path, SCHEMA, partition_by="area")
            table.write_once(area, rows((area, "x", 1)))
            assert collect_sorted_rows(table.read([area])) == [(area, "x", 1)]
        return max(map(len, listings))

    baseline_size = measure_max_listing_size("a")
    commits = Commits(spark, tmp_path)
    for n in range(120):
        with commits.begin(f"run{n}") as batch_id:
            (tmp_path / f"part={n}/batch={batch_id}").mkdir(parents=True)
    assert measure_max_listing_size("b") <= baseline_size and len(listings) < 20
    assert commits.last().startswith("00000122")


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (path,) = materialize(spark.range(3).coalesce(1), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")
