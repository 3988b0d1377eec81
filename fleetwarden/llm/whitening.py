"""PCA whitening of vectors using MLlib's `BlockMatrix`.

The centred rows X are grouped into indexed blocks. The scatter matrix X^T X is decomposed on the
driver, and a second multiplication projects the rows with the whitening matrix.

`BlockMatrix` partitions a product by the row and column index of each output block. With a single
block column, one task would compute the entire scatter matrix. Blocks are therefore spread over
`lanes` block columns, so that both multiplications are balanced across a square grid of tasks.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from fleetwarden.llm.batches import LARGE_ROW_PARQUET_OPTIONS, map_batches, iter_rows
from fleetwarden.sources.scratch import materialize

# Maximum number of entries per block, and approximate number of blocks multiplied per task.
BLOCK_ENTRIES = 1 << 18
_BLOCKS_PER_TASK = 32
# Components below this fraction of the largest variance are treated as rounding noise.
_RANK_TOLERANCE = 1e-10
# Integers are summed as three digits of this bit width, avoiding overflow up to two trillion rows.
_DIGIT_BITS = 22


@dataclass(frozen=True)
class WhiteningModel:
    """The mean of `n` vectors, and the eigenvalues and unit eigenvectors of their covariance.

    Components are stored as columns in descending eigenvalue order, each signed so that its
    largest-magnitude entry is positive. Zero-variance components are dropped because they cannot
    be scaled to unit variance.
    """

    n: int
    mean: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix to apply to centred rows."""
        return self.components / np.sqrt(self.variances)


@dataclass(frozen=True)
class RowBlocks:
    """Materialized vectors, one row per `block`, with `values`, `sums` and `kept` columns."""

    table: DataFrame
    keep: Sequence[str]
    n: int
    dimensions: int
    height: int
    n_blocks: int

    @property
    def lanes(self) -> int:
        """The number of block columns, which is the side length of the square task grid."""
        n_cores = self.table.sparkSession.sparkContext.defaultParallelism
        return math.isqrt(
            max(self.n_blocks // _BLOCKS_PER_TASK, min(self.n_blocks, n_cores), 1)
        )

    def centred(self, mean: np.ndarray) -> DataFrame:
        """Return each `block` as a mean-centred `matrix`, zero-padded to the block height."""
        height, width = self.height, self.dimensions
        schema = StructType().add("block", "long").add("matrix", MatrixUDT())
        matrix_type = to_arrow_type(MatrixUDT.sqlType())

        def centre_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, values in iter_rows(batches):
                rows = np.frombuffer(values).reshape(-1, width) - mean
                padded = np.pad(rows, [(0, height - len(rows)), (0, 0)])
                dense = 1, height, width, None, None, padded.ravel("F"), False
                yield pa.record_batch(
                    [[block_id], pa.array([dense], matrix_type)], schema.names
                )

        blocks = self.table.select("block", "values")
        n_tasks = self.lanes**2
        can_coalesce = blocks.rdd.getNumPartitions() >= n_tasks
        partitioned = (
            blocks.coalesce(n_tasks) if can_coalesce else blocks.repartition(n_tasks)
        )
        return partitioned.mapInArrow(centre_blocks, schema)

    def in_lanes(self, centred: DataFrame, stride: int = 1) -> BlockMatrix:
        """Build a matrix with one block per block row, switching lanes every `stride` blocks."""
        block_index = F.struct("block", F.floor(F.col("block") / stride) % self.lanes)
        shape = self.n_blocks * self.height, self.lanes * self.dimensions
        # Call the JVM directly: the constructor would first pickle an RDD element by element.
        args = (
            centred.select(block_index, "matrix"),
            self.height,
            self.dimensions,
            *shape,
        )
        return BlockMatrix(callMLlibFunc("createBlockMatrix", *args), *args[1:])


def _matrix_to_blocks(matrix: BlockMatrix) -> DataFrame:
    """Return each block's row index as `block`, with its `entries` in column-major order."""
    blocks = callMLlibFunc("getMatrixBlocks", matrix._java_matrix_wrapper._java_model)
    entries = F.unwrap_udt("_2")["values"].alias("entries")
    return blocks.select(F.col("_1._1").alias("block"), entries)


def is_finite_vector(vector: Column) -> Column:
    """Check that an array of doubles is non-empty and contains only finite values.

    Unlike `forall`, these expressions support codegen. An empty array or a null element makes one
    of them null, which is treated as false.
    """
    is_bounded = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return F.coalesce(is_bounded & ~F.array_contains(vector, math.nan), F.lit(False))


def build_row_blocks(
    rows: DataFrame,
    column: str = "embedding",
    keep: Sequence[str] = ("vec_id",),
    block_entries: int = BLOCK_ENTRIES,
) -> RowBlocks:
    """Split each partition's vectors into blocks and materialize them without a shuffle.

    Drops vectors that are null, empty or contain a null or non-finite element. Only vectors of the
    most common length are kept, with ties going to the longest. Rows are not deduplicated.
    """
    keep_cols = [F.col("`" + name.replace("`", "``") + "`") for name in keep]
    # Parquet cannot store an empty struct, so fall back to a placeholder field.
    fields = [col.alias(f"c{i}") for i, col in enumerate(keep_cols or [F.lit(0)])]
    # The generator blocks filter pushdown, so a derived vector is not recomputed per predicate.
    vector = F.explode(F.array(F.col(column).cast("array<double>"))).alias("vector")
    vectors_df = rows.select(F.struct(*fields).alias("kept"), vector)
    valid_df = vectors_df.where(is_finite_vector(F.col("vector")))
    length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    width = (
        length_counts.select(F.max(F.struct("count", "length"))["length"]).first()[0]
        or 0
    )
    max_rows = max(1, block_entries // max(width, 1))
    schema = StructType.fromDDL(
        "task int, number long, n int, `values` binary, sums array<double>"
    )
    schema.add("kept", ArrayType(valid_df.schema.toNullable()["kept"].dataType))

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        task_id = pa.array([TaskContext.get().partitionId()], pa.int32())
        block_ids = count()
        for batch in batches:
            bounds = np.linspace(
                0, len(batch), math.ceil(len(batch) / max_rows) + 1, dtype=int
            )
            for start, end in pairwise(bounds):
                kept, vectors = batch[start:end].columns
                values = vectors.flatten().to_numpy().reshape(-1, width)
                metadata = [[next(block_ids)], pa.array([len(values)], pa.int32())]
                kept_list = pa.ListArray.from_arrays([0, len(kept)], kept)
                columns = [
                    task_id,
                    *metadata,
                    [values.tobytes()],
                    [values.sum(axis=0)],
                    kept_list,
                ]
                yield pa.record_batch(columns, names=schema.names)

    blocks_df = valid_df.where(F.size("vector") == width).mapInArrow(
        split_into_blocks, schema
    )
    blocks_df = materialize(blocks_df, "row-blocks", LARGE_ROW_PARQUET_OPTIONS)
    # As in `zipWithIndex`, only per-partition counts are collected to the driver.
    task_stats = (
        blocks_df.groupBy("task").agg(F.count("*"), F.sum("n"), F.max("n")).toArrow()
    )
    task_ids, n_blocks, n_rows, heights = (
        values.to_numpy() for values in task_stats.columns
    )
    offsets = pa.table({"task": task_ids, "first": np.cumsum(n_blocks) - n_blocks})
    joined_df = blocks_df.join(
        F.broadcast(rows.sparkSession.createDataFrame(offsets)), "task"
    )
    indexed_df = joined_df.withColumn("block", F.col("first") + F.col("number"))
    sizes = n_rows.sum(), width, heights.max(initial=0), n_blocks.sum()
    return RowBlocks(indexed_df, list(keep), *map(int, sizes))


def _column_sums(rows: DataFrame, column: str) -> np.ndarray:
    totals = (
        rows.select(F.posexplode(column))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
    )
    return totals.toArrow().sort_by("pos")["total"].to_numpy()


def compute_scatter_matrix(blocks: RowBlocks, mean: np.ndarray) -> np.ndarray:
    """Compute X^T X for the centred rows X.

    The last two base-`lanes` digits of a block's index select its lane in the two operands. Each
    output block is then the scatter matrix of an equal share of the rows, and these are summed.
    """
    centred = blocks.centred(mean)
    left = blocks.in_lanes(centred)
    right = blocks.in_lanes(centred, stride=blocks.lanes)
    partial_scatters = _matrix_to_blocks(left.transpose().multiply(right))
    return _column_sums(partial_scatters, "entries").reshape(len(mean), len(mean))


def fit_whitening(blocks: RowBlocks, n_components: int | None = None) -> WhiteningModel:
    """Fit on the population covariance of all rows, keeping the top `n_components` (default all).

    Rank-deficient input yields fewer components, and empty or constant input yields none.
    The order of components with equal variance is undefined.
    """
    if not blocks.n:
        return WhiteningModel(0, np.empty(0), np.empty(0), np.empty((0, 0)), 0.0)
    mean = _column_sums(blocks.table, "sums") / blocks.n
    covariance = compute_scatter_matrix(blocks, mean) / blocks.n
    variances, eigenvectors = np.linalg.eigh(covariance)
    # Rounding error in the mean gives even identical vectors a tiny nonzero variance.
    noise_floor = max(
        _RANK_TOLERANCE * variances[-1], (1e-14 * np.linalg.norm(mean)) ** 2
    )
    top = np.flatnonzero(variances > noise_floor)[::-1][:n_components]
    components = eigenvectors[:, top]
    signs = np.sign(components[np.abs(components).argmax(axis=0), np.arange(len(top))])
    return WhiteningModel(
        blocks.n, mean, variances[top], components * signs, covariance.trace()
    )


def _project_blocks(blocks: RowBlocks, model: WhiteningModel) -> DataFrame:
    """Multiply each `block` by the whitening matrix, which is replicated once per lane."""
    spark, lanes, (width, height) = (
        blocks.table.sparkSession,
        blocks.lanes,
        model.matrix.T.shape,
    )
    if blocks.dimensions != height:
        raise ValueError(
            f"The model is for vectors of {height} entries, not {blocks.dimensions}"
        )
    matrix = DenseMatrix(height, width, model.matrix.ravel("F"))
    diagonal = spark.sparkContext.range(lanes, numSlices=1).map(
        lambda i: ((i, i), matrix)
    )
    whitening_matrix = BlockMatrix(
        diagonal, height, width, lanes * height, lanes * width
    )
    product = blocks.in_lanes(blocks.centred(model.mean)).multiply(whitening_matrix)
    entries, n_rows = F.col("entries"), blocks.height

    def extract_row(row_index: Column) -> Column:
        indices = F.sequence(row_index, F.lit(width * n_rows - 1), F.lit(n_rows))
        return F.transform(indices, lambda i: entries[i])

    rows = F.transform(F.sequence(F.lit(0), F.lit(n_rows - 1)), extract_row)
    return _matrix_to_blocks(product).select("block", rows.alias("whitened"))


def whiten(blocks: RowBlocks, model: WhiteningModel) -> DataFrame:
    """Apply any fitted model, returning each row's `keep` columns and its `whitened` vector.

    The vector is empty if the model has no components. Otherwise, a dimension mismatch between the
    rows and the model raises `ValueError`.
    """
    if blocks.n and len(model.variances):
        table = blocks.table.join(_project_blocks(blocks, model), "block")
    else:
        empty_vector = F.array().cast("array<double>")
        table = blocks.table.withColumn("whitened", F.array_repeat(empty_vector, "n"))
    unpadded = table.select(
        "kept", F.slice("whitened", 1, F.col("n")).alias("whitened")
    )
    cols = [F.col(f"kept.c{i}").alias(name) for i, name in enumerate(blocks.keep)]
    cols = [col for col, name in zip(cols, blocks.keep) if name.lower() != "whitened"]
    return unpadded.select(F.inline(F.arrays_zip("kept", "whitened"))).select(
        *cols, "whitened"
    )


def scaled_squared_deviation(rows: DataFrame, column: str) -> Column:
    """Compute sum((n * x - S) ** 2) for each of `n` integer vectors x with element-wise sum S.

    This is exactly n * n times the squared distance from the mean, or null on 64-bit overflow. Each
    term is computed as n * (x - S // n) - S % n, so no step overflows unless the result would.
    """
    entry, mask = F.col("col"), (1 << _DIGIT_BITS) - 1
    low, middle, high = (F.shiftright(entry, i * _DIGIT_BITS) for i in range(3))
    aggs = map(F.sum, [low.bitwiseAND(mask), middle.bitwiseAND(mask), high])
    totals = (
        rows.select(F.posexplode(column))
        .groupBy("pos")
        .agg(F.count("*"), *aggs)
        .collect()
    )
    n, means = 0, []
    for _, n, *digit_sums in sorted(totals):
        means.append(
            divmod(
                sum(total << i * _DIGIT_BITS for i, total in enumerate(digit_sums)), n
            )
        )
    quot, rem = (F.lit([mean[i] for mean in means]).cast("array<long>") for i in (0, 1))

    def scaled_deviation(x: Column, pos: Column) -> Column:
        return F.try_subtract(
            F.try_multiply(F.try_subtract(x, quot[pos]), F.lit(n)), rem[pos]
        )

    return F.aggregate(
        F.transform(column, scaled_deviation),
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )


def identity_error(whitened: DataFrame) -> float:
    """Return max(abs(covariance - identity)) for the `whitened` vectors, or 0 for empty input."""
    vectors = whitened.select("whitened")
    n = vectors.count()
    mean = _column_sums(vectors, "whitened") / n
    if not len(mean):
        return 0.0

    def compute_scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            centred = batch[0].flatten().to_numpy().reshape(-1, len(mean)) - mean
            yield [[(centred.T @ centred).ravel()]]

    total = _column_sums(
        map_batches(vectors, compute_scatter, "scatter array<double>"), "scatter"
    )
    return float(np.abs(total / n - np.eye(len(mean)).ravel()).max())
