"""Tests for WARC archive round trips and the sort order of the merged capture index."""

import gzip
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from fleetwarden.llm.capture_index import (
    build_index,
    summarize_capture_history,
    merge_runs,
)
from fleetwarden.llm.queries import archived_pages
from fleetwarden.llm.statements import ARCHIVE_RECORDS_SQL
from fleetwarden.llm.urls import url_key
from fleetwarden.llm.warc import plan_records, read_archives, write_archives
from fleetwarden.llm.warc_records import read_record, write_record
from tests.llm.support import assert_agrees_with_sql, sort_rows, pages, prose, table
from tests.support import NOW, collect_sorted_rows

EMPTY_DIGEST = "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


@pytest.mark.usefixtures("like_a_cluster")
def test_archive_round_trip(spark, tmp_path):
    # Synthetic injection cases: a payload that looks like a WARC record and a URL that contains
    # a WARC header.
    htmls = [
        "<p>é😀",
        None,
        "",
        "<p>é😀",
        "\r\n\r\nWARC/1.1\r\n\r\n",
        prose(Random(1), 200_000),
    ]
    rows = [(n, f"http://a.example/{n}", html) for n, html in enumerate(htmls)]
    rows += [
        rows[3],
        (None, None, htmls[0]),
        (6, "http://a/\r\nWARC-Type: revisit", "x"),
    ]
    manifest_df = write_archives(
        pages(spark, rows), tmp_path / "a [1]", NOW, archive_bytes=900
    )
    captures_df = read_archives(manifest_df)
    assert manifest_df.count() > 2
    assert collect_sorted_rows(
        captures_df, "page_id", "record_type", "refers_to", "payload_bytes", "payload"
    ) == [
        (None, "response", None, 9, htmls[0].encode()),
        (0, "response", None, 9, htmls[0].encode()),
        (1, "response", None, 0, b""),
        (2, "revisit", 1, 0, None),
        (3, "revisit", 0, 9, None),
        (3, "revisit", 0, 9, None),
        (4, "response", None, 16, htmls[4].encode()),
        (5, "response", None, len(htmls[5]), htmls[5].encode()),
        (6, "response", None, 1, b"x"),
    ]
    by_id = {row["page_id"]: row for row in captures_df.toArrow().to_pylist()}
    assert by_id[1]["payload_digest"] == by_id[2]["payload_digest"] == EMPTY_DIGEST
    assert (by_id[None]["url"], by_id[6]["url"]) == (
        None,
        "http://a/%0D%0AWARC-Type:%20revisit",
    )
    for row in by_id.values():
        gzip_member = Path(row["file"].removeprefix("file:")).read_bytes()[
            row["offset"] :
        ][: row["length"]]
        assert read_record(gzip.decompress(gzip_member)).page_id == row["page_id"]
        assert row["captured_at"] == NOW


def test_plan_skips_deduplication_of_small_payloads_and_uses_fetch_time(spark):
    earlier = NOW - timedelta(seconds=1)
    rows = [
        (n, "u", html, earlier if n else None)
        for n, html in enumerate(["ab", "ab", "é!", "é!"])
    ]
    pages_df = table(
        spark, "page_id long, url string, html string, fetched_at timestamp", rows
    )
    assert collect_sorted_rows(
        plan_records(pages_df, NOW, 3), "page_id", "captured_at", "refers_to"
    ) == [
        (0, "2026-04-20T00:00:00Z", None),
        (1, "2026-04-19T23:59:59Z", None),
        (2, "2026-04-19T23:59:59Z", None),
        (3, "2026-04-19T23:59:59Z", 2),
    ]


def test_corrupt_or_truncated_record_raises(spark, tmp_path):
    # Simulate a corrupted payload and a truncated archive.
    record = write_record(1, "u", "2026-04-20T00:00:00Z", None, b"intact", 1)
    with pytest.raises(ValueError, match="digest"):
        read_record(gzip.decompress(record).replace(b"intact", b"broken"))
    (tmp_path / "cut.warc.gz").write_bytes(record + record[:-9])
    with pytest.raises(PythonException, match="ends inside"):
        read_archives(
            table(spark, "file string", [(f"{tmp_path}/cut.warc.gz",)])
        ).collect()


def test_empty_input(spark, tmp_path):
    assert (
        build_index(
            read_archives(write_archives(pages(spark, []), tmp_path, NOW))
        ).collect()
        == []
    )


@settings(deadline=None, derandomize=True)
@given(st.lists(st.lists(st.text("abc", max_size=2))))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs([iter(sorted(run)) for run in runs])) == sorted(
        sum(runs, [])
    )


def test_surt_key_canonicalizes_urls(spark):
    cases = {
        "https://user@WWW.Example.org:443/A?z=1&b=2#top": "org,example)/a?b=2&z=1",
        "http://a.b.example:8080": "example,b,a:8080)/",
        None: ")/",
    }
    urls_df = table(spark, "url string", [(url,) for url in cases])
    assert dict(urls_df.select("url", url_key("url")).collect()) == cases


@pytest.mark.usefixtures("like_a_cluster")
def test_index_is_globally_sorted_and_splits_hot_key_across_partitions(spark):
    rng = Random(2)
    paths = ["hot"] * 5 + ["a", "a/", "a!", "ab", "é", "😀", "\uffee", "z", "z0", "z00"]
    timestamps = [
        None,
        *(NOW - timedelta(days=days, microseconds=1) for days in range(0, 30_000, 700)),
    ]
    rows = [(rng.choice(paths), rng.choice(timestamps), n - 50) for n in range(900)]
    rows += [*rows[:40], *[("hot", None, None)] * 30]
    rng.shuffle(rows)
    schema = "url string, captured_at timestamp, page_id long"
    schema += ", record_type string, payload_digest string"
    captures_df = table(
        spark, schema, [(f"http://h/{p}", *rest, "response", "x") for p, *rest in rows]
    )
    index_df = build_index(captures_df.repartition(7), part_captures=100, page_lines=3)
    actual = collect_sorted_rows(
        index_df, "part", "position", "url_key", "captured_at", "page_id"
    )
    assert [row[2:] for row in actual] == sort_rows(
        (f"h)/{path}", *rest) for path, *rest in rows
    )
    hot_key_rows = [row for row in actual if row[2] == "h)/hot"]
    assert len({row[0] for row in hot_key_rows}) >= 3
    (history,) = collect_sorted_rows(
        summarize_capture_history(index_df).filter("url_key = 'h)/hot'")
    )
    assert history[1:5] == (
        {"part": hot_key_rows[0][0], "position": hot_key_rows[0][1]},
        len(hot_key_rows),
        0,
        1,
    )


def test_query_matches_sql(spark, sample_dir):
    assert_agrees_with_sql(
        archived_pages(spark, sample_dir), ARCHIVE_RECORDS_SQL, sample_dir
    )
