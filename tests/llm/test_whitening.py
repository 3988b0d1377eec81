"""Tests for block-matrix whitening against a NumPy reference on the full matrix."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetwarden.llm.queries import whitened_embeddings
from fleetwarden.llm.whitening import (
    scaled_squared_deviation,
    fit_whitening,
    identity_error,
    build_row_blocks,
    whiten,
)
from tests.llm.support import table
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [1.0, math.nan, 2.0],
    [-math.inf, 0.0, 0.0],
    [1.0, 2.0],
]


def whiten_with_numpy(vectors, n_components):
    centred = vectors - vectors.mean(axis=0)
    u, singular_values, _ = np.linalg.svd(centred, full_matrices=False)
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    return u[:, :n_components] * math.sqrt(len(vectors)), variance_ratios[:n_components]


def assert_equal_up_to_signs(actual, expected):
    signs = np.sign((actual * expected).sum(axis=0))
    np.testing.assert_allclose(actual * signs, expected, atol=1e-7)


def test_multi_block_whitening_with_large_mean_matches_numpy(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr("fleetwarden.llm.whitening._BLOCKS_PER_TASK", 3)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(500, 3)) @ rng.normal(size=(3, 3)) + 1e6
    vectors[:170] = vectors[0]
    rows = [*enumerate(vectors.tolist()), *((-1, vector) for vector in INVALID_VECTORS)]
    blocks = build_row_blocks(
        table(spark, VECTORS_SCHEMA, rows), keep=["vec_id", "a.b"], block_entries=3 * 17
    )
    assert blocks.lanes > 1
    model = fit_whitening(blocks, 2)
    whitened_df = whiten(blocks, model).cache()
    expected, variance_ratios = whiten_with_numpy(vectors, 2)
    assert whitened_df.columns == ["vec_id", "a.b", "whitened"]
    assert_equal_up_to_signs(
        np.array([row[-1] for row in collect_sorted_rows(whitened_df)]), expected
    )
    assert model.explained == pytest.approx(variance_ratios)
    assert identity_error(whitened_df) < 1e-8

    new_blocks = build_row_blocks(
        table(spark, VECTORS_SCHEMA, [(None, vectors[0].tolist())] * 2)
    )
    first_whitened = collect_sorted_rows(whitened_df)[0][-1]
    assert (
        collect_sorted_rows(whiten(new_blocks, model))
        == [(None, pytest.approx(first_whitened))] * 2
    )
    with pytest.raises(ValueError, match="3 entries"):
        whiten(build_row_blocks(table(spark, VECTORS_SCHEMA, [(1, [1.0])])), model)


def test_drops_zero_variance_components(spark):
    collinear_blocks = build_row_blocks(
        table(spark, VECTORS_SCHEMA, [(n, [n * 1.0, n * 2.0, 5.0]) for n in (0, 1)])
    )
    actual = collect_sorted_rows(
        whiten(collinear_blocks, fit_whitening(collinear_blocks, 8))
    )
    assert actual == [(0, pytest.approx([-1.0])), (1, pytest.approx([1.0]))]
    constant_blocks = build_row_blocks(
        table(spark, VECTORS_SCHEMA, [(7, [0.1, 0.7])] * 3)
    )
    assert (
        collect_sorted_rows(whiten(constant_blocks, fit_whitening(constant_blocks)))
        == [(7, [])] * 3
    )


def test_identity_error_is_computed_from_input_rows(spark):
    df = spark.createDataFrame(
        [([4.0, 1.0],), ([0.0, -1.0],)], "whitened array<double>"
    )
    assert identity_error(df) == pytest.approx(3.0)


@pytest.mark.parametrize("centre", [0, 2**63 - 2**41, 2**41 - 2**63])
def test_deviation_is_exact_when_sums_exceed_int64_and_null_when_result_overflows(
    spark, centre
):
    vectors = [
        [centre + offset, offset % 7 - 5] for offset in (-(2**40), -9, 0, 4, 4, 2**40)
    ]
    sums = [sum(entries) for entries in zip(*vectors)]
    expected = [
        sum((6 * x - total) ** 2 for x, total in zip(vector, sums))
        for vector in vectors
    ]
    df = spark.createDataFrame(enumerate(vectors), "id long, x array<long>")
    actual = collect_sorted_rows(
        df.select("id", scaled_squared_deviation(df, "x").alias("deviation"))
    )
    assert actual == list(enumerate([None, *expected[1:-1], None]))


@pytest.mark.parametrize(
    "vectors", [[], INVALID_VECTORS[:5] + [[1e30, 0.0]], [[1.0, 2.0]]]
)
def test_query_returns_no_rows_without_variance(spark, tmp_path, vectors):
    table(spark, VECTORS_SCHEMA, enumerate(vectors)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_query_matches_numpy_and_exact_integer_arithmetic(spark, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    x = (
        np.floor(np.array(embeddings["embedding"].to_pylist()) * 1024).astype(int)
        + 100_000
    )
    actual = (
        whitened_embeddings(spark, sample_dir).orderBy("vec_id", "component").toArrow()
    )
    columns = {
        name: actual[name].to_numpy().reshape(len(x), 8) for name in actual.column_names
    }
    expected, variance_ratios = whiten_with_numpy(x, 8)
    deviations = ((len(x) * x - x.sum(axis=0)).astype(object) ** 2).sum(axis=1)
    assert_equal_up_to_signs(columns["whitened"], expected)
    assert (columns["vec_id"].T == embeddings["vec_id"].to_numpy()).all()
    assert (columns["component"] == np.arange(1, 9)).all() and (
        columns["n"] == len(x)
    ).all()
    assert (columns["deviation"].T == deviations).all()
    assert (
        np.allclose(columns["explained"], variance_ratios)
        and columns["identity_error"].max() < 1e-9
    )
