"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Centred rows are numbered and partitioned into the blocks of an MLlib `BlockMatrix`. Its transpose times itself gives
the scatter matrix, which is small enough to eigendecompose on the driver. A second block product projects the rows.

MLlib assigns each task a rectangle of output blocks and holds all their inputs in memory. A single column of row
blocks would therefore send the whole table to one task for the scatter matrix, and to a few for the projection. To
avoid this, each row block is shifted into one of several block columns, called *lanes*. The output blocks then form a
square grid that MLlib partitions evenly, with no more block multiplications than the single-column layout needs.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegralType, StructType

from gridloom.errors import InputError
from gridloom.functions.columns import named
from gridloom.llm.texts import run_starts
from gridloom.llm.vectors import is_finite, matrix
from gridloom.operators.skew import salted_join
from gridloom.tasks import register_pickle_by_value
from gridloom.workspace import materialize

register_pickle_by_value(__name__)

BLOCK_VALUES = 1 << 18

_BLOCKS_PER_TASK = 16
# Components with less than this fraction of the first component's variance contain only rounding error.
_MIN_VARIANCE = 1e-10
# Number of low bits that `monotonically_increasing_id` uses for the row position within a partition.
_POSITION_BITS = 33
# MLlib's type code for a dense (rather than sparse) matrix.
_DENSE_MATRIX_TYPE = 1


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening model fitted on `count` distinct vectors. `sums` holds per-dimension totals, exact for integers.

    `projection` has one column per component: its unit eigenvector divided by the square root of its eigenvalue.
    `explained` holds each component's explained variance ratio. `identity_error` is the maximum absolute difference
    between the identity matrix and the covariance of the projected training vectors.
    """

    count: int
    sums: list
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        """The mean of the training vectors."""
        return np.array([total / self.count for total in self.sums])

    def deviation(self, vector: Column) -> Column:
        """Return an integer vector's squared distance from the mean, scaled by `count` squared to keep it exact.

        The result is null if it would overflow 63 bits or if `fit` would ignore the vector.
        """
        floor_mean, remainder = (
            np.array([divmod(total, self.count) for total in self.sums], np.int64)
            .reshape(-1, 2)
            .T
        )

        @F.arrow_udf("bigint")
        def compute_deviation(vectors: pa.Array) -> pa.Array:
            deltas = (
                matrix(vectors.fill_null([]), len(floor_mean), np.int64) - floor_mean
            )
            overflows = (
                np.square(deltas * float(self.count) - remainder).sum(axis=1)
                > 0.999999 * 2.0**63
            )
            null_mask = overflows | vectors.is_null().to_numpy(zero_copy_only=False)
            return pa.array(
                np.square(deltas * self.count - remainder).sum(axis=1), mask=null_mask
            )

        return compute_deviation(F.when(self.takes(vector), vector))

    def takes(self, vector: Column) -> Column:
        """Check whether a vector is finite and matches the fitted dimension."""
        return is_finite(vector) & (F.size(vector) == len(self.sums)) & (self.count > 0)


def fit(
    df: DataFrame,
    n_components: int = 16,
    vector_col: str = "embedding",
    block_values: int = BLOCK_VALUES,
) -> WhiteningModel:
    """Fit the top `n_components` principal components, deduplicating vectors first so duplicates cannot bias them.

    Vectors are ignored if they are null, empty, not of the most common length, or contain a null or non-finite
    element. Zero-variance components are dropped, so fewer than two distinct vectors produce a model with no
    components. Signs are chosen so that each component's largest-magnitude element is positive. Eigenvectors with
    equal eigenvalues are arbitrary but orthogonal.
    """
    if n_components < 1:
        raise InputError("ask for at least one component")
    vectors = df.select(df[vector_col].alias("vector")).where(
        is_finite(F.col("vector")) & (F.size("vector") > 0)
    )
    dim = vectors.select(F.mode(F.size("vector"), deterministic=True)).first()[0]
    if dim is None:
        return WhiteningModel(0, [], np.empty((0, 0)), np.empty(0))
    distinct_vectors, count = _assign_row_numbers(
        vectors.where(F.size("vector") == dim).distinct()
    )
    model = WhiteningModel(
        count, _sum_by_dimension(distinct_vectors), np.empty((dim, 0)), np.empty(0)
    )
    blocks = _RowBlocks(distinct_vectors, count, model.mean, block_values)

    covariance = blocks.scatter() / count
    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(covariance)
    )
    component_idx = np.flatnonzero(eigenvalues > _MIN_VARIANCE * eigenvalues[0])[
        :n_components
    ]
    if count == 1 or not len(component_idx):
        return model
    signs = np.sign(eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(dim)])
    projection = (eigenvectors * signs)[:, component_idx] / np.sqrt(
        eigenvalues[component_idx]
    )
    error = np.abs(
        _compute_covariance(blocks.times(projection), count)
        - np.eye(len(component_idx))
    ).max()
    variance_ratios = eigenvalues[component_idx] / covariance.trace()
    return replace(
        model,
        projection=projection,
        explained=variance_ratios,
        identity_error=float(error),
    )


def transform(
    df: DataFrame,
    model: WhiteningModel,
    vector_col: str = "embedding",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Add or replace `whitened`, an array column with one value per component.

    Rows whose vector `fit` would ignore are dropped. All other rows and columns are preserved, including duplicates
    and nulls. Empty input returns no rows, and a model with no components produces empty arrays.
    """
    valid_df = df.where(model.takes(df[vector_col]))
    fallback_df = valid_df.withColumn("whitened", F.array().cast("array<double>"))
    if not len(model.explained):
        return fallback_df
    numbered_df, count = _assign_row_numbers(
        valid_df.toDF(*(f"column_{n}" for n in range(len(df.columns))))
    )
    if not count:
        return fallback_df
    # Make temporary names longer than any input column name to avoid collisions. Input columns stay separate so
    # that Spark can prune unused ones before the join.
    number_col, values_col = (
        "_" * max(map(len, df.columns)) + name for name in ("number", "values")
    )
    numbered_df = numbered_df.toDF(*df.columns, number_col)
    vectors = numbered_df.select(
        *named(number=number_col, vector=numbered_df[vector_col])
    )
    blocks = _RowBlocks(vectors, count, model.mean, block_values)
    whitened_df = (
        blocks.times(model.projection)
        .selectExpr("*", "explode(sequence(0, height - 1)) AS place")
        .selectExpr(
            f"block * {blocks.height}L + place AS {number_col}",
            f"array({', '.join(f'values[place + {n} * height]' for n in range(len(model.explained)))}) AS {values_col}",
        )
    )
    return (
        numbered_df.join(whitened_df.hint("merge"), number_col)
        .withColumn("whitened", F.col(values_col))
        .drop(number_col, values_col)
    )


class _RowBlocks:
    """Centred vectors in blocks of consecutive rows, with the scatter and projection block products.

    Blocks are passed to and from MLlib as DataFrames, using the same two JVM calls as PySpark's own wrapper. The RDD
    API would pickle every value.
    """

    def __init__(
        self, numbered_df: DataFrame, count: int, mean: np.ndarray, block_values: int
    ):
        self._count = count
        self._width = len(mean)
        self.height = max(1, block_values // len(mean))
        self._spark, n_blocks = numbered_df.sparkSession, math.ceil(count / self.height)
        self._lanes = math.ceil(math.sqrt(n_blocks))
        n_partitions = max(
            math.ceil(n_blocks / _BLOCKS_PER_TASK),
            min(n_blocks, self._spark.sparkContext.defaultParallelism),
        )
        chunks = _pack_row_chunks(
            numbered_df, self.height, self._width
        ).repartitionById(n_partitions, "block")
        self._rows = self._in_lanes(
            _to_dense_matrices(chunks, lambda group: _unpack_row_chunks(group) - mean),
            f"block % {self._lanes}",
        )

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix `X.T @ X` by summing partial products, one output block per row block."""
        partial_products = (
            self._in_lanes(_blocks_to_df(self._rows), f"block DIV {self._lanes}")
            .transpose()
            .multiply(self._rows)
        )
        return _tree_sum(_extract_block_values(partial_products), lambda block: block)

    def times(self, projection: np.ndarray) -> DataFrame:
        """Multiply the rows by `projection`, replicated per lane. See `_extract_block_values` for the output format."""
        lanes = self._spark.range(self._lanes).selectExpr("int(id) AS block")
        replicas = _to_dense_matrices(
            lanes.repartitionById(math.isqrt(self._lanes), "block"),
            lambda _: projection,
        )
        block_diagonal = _build_block_matrix(
            replicas,
            "block",
            projection.shape,
            [self._lanes * size for size in projection.shape],
        )
        return _extract_block_values(self._rows.multiply(block_diagonal))

    def _in_lanes(self, blocks: DataFrame, block_col_sql: str) -> BlockMatrix:
        return _build_block_matrix(
            blocks,
            block_col_sql,
            (self.height, self._width),
            (self._count, self._lanes * self._width),
        )


def _pack_row_chunks(
    numbered_df: DataFrame, rows_per_block: int, dim: int
) -> DataFrame:
    """Compress each run of adjacent rows in a `block` into a chunk (`slab`), which is cheaper to shuffle than the rows."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            row_numbers = batch["number"].to_numpy()
            vectors = matrix(batch["vector"], dim)
            starts = run_starts(row_numbers // rows_per_block)
            runs = zip(np.split(row_numbers, starts[1:]), np.split(vectors, starts[1:]))
            chunks = [zstandard.compress(pickle.dumps(run), level=1) for run in runs]
            yield pa.record_batch(
                {
                    "block": pa.array(
                        row_numbers[starts] // rows_per_block, pa.int32()
                    ),
                    "slab": chunks,
                }
            )

    return numbered_df.mapInArrow(pack_batches, "block int, slab binary")


def _unpack_row_chunks(chunks: pa.Table) -> np.ndarray:
    """Decompress one block's chunks from `_pack_row_chunks` and return the vectors sorted by row number."""
    row_numbers, vectors = zip(
        *(
            pickle.loads(zstandard.decompress(chunk))
            for chunk in chunks["slab"].to_pylist()
        )
    )
    return np.vstack(vectors)[np.argsort(np.concatenate(row_numbers))].astype(
        np.float64
    )


def _to_dense_matrices(
    df: DataFrame, build_array: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Apply `build_array` to each `block` group and return the result as a dense MLlib `matrix` column."""
    schema = StructType().add("block", "integer").add("matrix", MatrixUDT())
    matrix_type = to_arrow_type(MatrixUDT.sqlType())

    def build_block(group: pa.Table) -> pa.Table:
        values = build_array(group)
        fields = (
            _DENSE_MATRIX_TYPE,
            *values.shape,
            None,
            None,
            values.ravel("F"),
            False,
        )
        return pa.table(
            {"block": group["block"][:1], "matrix": pa.array([fields], matrix_type)}
        )

    return df.groupBy("block").applyInArrow(build_block, schema)


def _build_block_matrix(
    blocks: DataFrame,
    block_col_sql: str,
    block_shape: Sequence[int],
    shape: Sequence[int],
) -> BlockMatrix:
    indexed_blocks = blocks.selectExpr(
        f"struct(bigint(block) AS row, bigint({block_col_sql}) AS lane)", "matrix"
    )
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", indexed_blocks, *block_shape, *shape),
        *block_shape,
    )


def _blocks_to_df(block_matrix: BlockMatrix) -> DataFrame:
    """Return each block as `matrix`, with its block row index as `block`. Reading them does not rerun any shuffle."""
    indexed_blocks = callMLlibFunc(
        "getMatrixBlocks", block_matrix._java_matrix_wrapper._java_model
    ).toDF("place", "matrix")
    return indexed_blocks.selectExpr("place._1 AS block", "matrix")


def _extract_block_values(product: BlockMatrix) -> DataFrame:
    """Return each block's row index (`block`), row count (`height`) and column-major `values`."""
    fields = F.unwrap_udt("matrix")
    return _blocks_to_df(product).select(
        "block", *named(height=fields["numRows"], values=fields["values"])
    )


def _tree_sum(
    blocks: DataFrame, map_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Map each block to a small array and sum the results, first within each partition and then with `treeReduce`."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for height, values in zip(batch["height"].to_pylist(), batch["values"]):
                total = total + map_fn(values.values.to_numpy().reshape(-1, height).T)
        yield pa.record_batch({"total": [pickle.dumps(total)]})

    return (
        blocks.mapInArrow(sum_partition, "total binary")
        .rdd.map(lambda row: pickle.loads(row.total))
        .treeReduce(np.add)
    )


def _assign_row_numbers(df: DataFrame) -> tuple[DataFrame, int]:
    """Add a contiguous zero-based `number` and also return the row count. Materializes first so retries cannot renumber."""
    materialized_df = materialize(
        df.withColumn("serial", F.monotonically_increasing_id())
    )
    materialized_df = materialized_df.withColumn(
        "task", F.shiftright("serial", _POSITION_BITS)
    )
    partition_sizes = dict(sorted(materialized_df.groupBy("task").count().collect()))
    *partition_offsets, count = accumulate(partition_sizes.values(), initial=0)
    offset_table = pa.table(
        {
            "task": pa.array(partition_sizes, pa.int64()),
            "before": pa.array(partition_offsets, pa.int64()),
        }
    )
    joined_df = salted_join(
        materialized_df,
        df.sparkSession.createDataFrame(offset_table),
        ["task"],
        spread_by=["serial"],
    )
    row_number = F.col("before") + F.col("serial") % (1 << _POSITION_BITS)
    return joined_df.select(*df.columns, row_number.alias("number")), count


def _sum_by_dimension(vectors: DataFrame) -> list:
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    elements = vectors.select(F.posexplode("vector"))
    totals = elements.groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(28)" if is_integral else "double"))
    )
    return [
        int(total) if is_integral else total for _, total in sorted(totals.collect())
    ]


def _compute_covariance(blocks: DataFrame, count: int) -> np.ndarray:
    """Compute the covariance of already centred rows, correcting for any residual mean left by rounding."""
    moments = (
        _tree_sum(blocks, lambda rows: np.vstack([rows.T @ rows, rows.sum(axis=0)]))
        / count
    )
    return moments[:-1] - np.outer(moments[-1], moments[-1])
