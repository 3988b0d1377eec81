"""Test that each pipeline stage drops exactly the documents it is meant to filter out."""

from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleetwarden.llm.tables import SCHEMAS, TRAINING_TOKENIZER, tokenizer_path
from tests.llm.support import prose, table
from tests.support import collect_sorted_rows


def write_corpus(spark, data_dir, docs, benchmark_items):
    table(spark, SCHEMAS["documents"], docs).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, SCHEMAS["benchmark"], benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.mark.usefixtures("like_a_cluster")
def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = Random(1)
    benchmark_text = prose(rng, 30)
    original = prose(rng, 300)
    lines = "\n".join(prose(rng, 9) for _ in range(4))
    clean_texts = [lines, original, f"{lines}\nthe end", prose(rng, 30_000)]
    clean_texts += [prose(rng, 60, lang) for lang in ["en", "de"] * 10]
    rejects_by_stage = {
        "language_id": [None, "", "1 2 3", f"{prose(rng, 20)} {prose(rng, 20, 'de')}"],
        "line_dedup": [lines],
        "near_dedup": [original, f"{original} more"],
        "decontamination": [f"{prose(rng, 90)} {benchmark_text}"],
    }
    texts = clean_texts + sum(rejects_by_stage.values(), [])
    rows = [
        (n, text, "de" if "ü" in (text or "") else "en", None, 0)
        for n, text in enumerate(texts)
    ]
    rows += [rows[5], (None, prose(rng, 50), None, None, None)]
    data_dir = write_corpus(spark, tmp_path, [], [(1, benchmark_text), (2, None)])

    dropped_end = len(clean_texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, table(spark, SCHEMAS["documents"], rows), data_dir)
        assert result.columns == corpus_pipeline.COLUMNS
        rows, dropped_end = collect_sorted_rows(result), dropped_end + len(
            rejects_by_stage[name]
        )
        dropped_ids = set(range(len(clean_texts), dropped_end))
        assert {row[0] for row in rows} == {None, *range(len(texts))} - dropped_ids
    assert [row[1] for row in rows[1:]] == [
        lines,
        original,
        "the end",
        *clean_texts[3:],
    ]
    assert rows[3][4] == len("the end")

    packed = corpus_pipeline.pack_sequences(
        spark, table(spark, SCHEMAS["documents"], rows), data_dir
    )
    ids = np.frombuffer(
        b"".join(
            ids for *_, ids in collect_sorted_rows(packed, "doc_id", "piece", "ids")
        ),
        "<u4",
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(TRAINING_TOKENIZER))
    assert tokenizer.decode(ids) == "".join(
        row[1] + tokenizer.decode([2]) for row in rows
    )


@pytest.mark.parametrize(
    ("name", "doc_ids"),
    [
        ("line_dedup", [None, 1, 2, 3, 4, 4]),
        ("near_dedup", [None, 1, 2, 3, 4]),
        ("decontamination", [None, 1, 2, 3, 4, 4]),
        ("packing", [None, 1, 2, 3, 4, 4]),
    ],
)
def test_downstream_stage_handles_null_empty_and_duplicate_rows_in_isolation(
    spark, tmp_path, name, doc_ids
):
    texts = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " \n\n\n "),
        (4, "twice"),
        (4, "twice"),
    ]
    docs = table(
        spark, SCHEMAS["documents"], [(*row, None, None, None) for row in texts]
    )
    data_dir = write_corpus(spark, tmp_path, [], [(1, "x y z")])
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert collect_sorted_rows(result, "doc_id") == [*zip(doc_ids)]


def test_pipeline_runs_end_to_end(spark, tmp_path):
    docs = [
        (n, text, None, None, None)
        for n, text in enumerate(["a b", "A b", None, "x y z"])
    ]
    packed = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, docs, [(1, "x y z")])
    )
    assert collect_sorted_rows(packed, "doc_id", "length", "offset") == [(0, 3, 0)]


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
