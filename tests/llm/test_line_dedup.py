"""Test line deduplication against a brute-force reference implementation."""

import re
from random import Random

import pytest

from fleetwarden.llm.line_dedup import hash_line_windows, remove_repeated_lines
from fleetwarden.llm.queries import deduplicated_lines
from fleetwarden.llm.statements import DEDUPLICATED_LINES_SQL
from tests.llm.support import EDGE_CASE_TEXTS, assert_agrees_with_sql, make_documents
from tests.support import collect_sorted_rows


def brute_force_line_dedup(texts):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines, removed_indices = [] if text is None else text.split("\n"), set()
        for start, window in enumerate(zip(lines, lines[1:], lines[2:])):
            if window in seen and "".join(window).encode().strip():
                removed_indices |= {start, start + 1, start + 2}
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, text and deduped_text, len(lines), len(removed_indices)


@pytest.mark.usefixtures("like_a_cluster")
def test_matches_brute_force_on_random_skewed_and_long_texts(spark):
    rng = Random(1)
    texts = [
        "\n".join(rng.choices([*"abcdef", "", " "], k=rng.randrange(9)))
        for _ in range(200)
    ]
    texts += [f"{n}\nhot\nwindow\nhere\n{n}" for n in range(100)]
    texts += [
        "\n".join(str(rng.randrange(60)) for _ in range(50_000)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    cleaned = remove_repeated_lines(make_documents(spark, enumerate(texts)))
    assert collect_sorted_rows(
        cleaned, "doc_id", "text", "n_lines", "n_removed_lines"
    ) == list(brute_force_line_dedup(texts))


def test_merges_overlapping_windows_and_preserves_other_columns(spark):
    docs = make_documents(
        spark, [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny\nz\nb\nc\nd"), (3, "a\nb")]
    )
    spans = [{"line": 0, "n_lines": 1}, {"line": 5, "n_lines": 2}]
    modified_docs = remove_repeated_lines(docs).where("n_removed_lines > 0")
    assert collect_sorted_rows(
        modified_docs, "doc_id", "text", "kept_spans", "n_lines", "doc", "a.b"
    ) == [(2, "x\ny\nz", spans, 10, "extra", "extra")]


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (1, "x\ny\nz\n!"),
        (None, "x\ny\nz"),
        (None, None),
    ]
    assert collect_sorted_rows(
        remove_repeated_lines(make_documents(spark, rows)), "doc_id", "text"
    ) == [
        (None, None),
        (None, "x\ny\nz"),
        (1, "!"),
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
    ]


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    docs = make_documents(spark, [(1, "a")])
    assert remove_repeated_lines(docs.limit(0)).collect() == []
    for df in (hash_line_windows(docs), remove_repeated_lines(docs)):
        assert not re.search("Python|Pandas|Arrow", df._jdf.queryExecution().toString())


def test_query_matches_sql(spark, sample_dir):
    assert_agrees_with_sql(
        deduplicated_lines(spark, sample_dir), DEDUPLICATED_LINES_SQL, sample_dir
    )
