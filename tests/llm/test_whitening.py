"""Test distributed whitening against a local NumPy singular value decomposition."""

import math

import numpy as np
import pytest
from pyspark.mllib.linalg.distributed import BlockMatrix

from gridloom.llm import whitening
from tests.llm.corpus import collect_sorted, with_clashing_columns
from tests.support import make_df, collect_tuples, without_broadcasts


def reference_whitening(
    vectors: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened vectors and the explained variance ratios."""
    distinct = np.unique(vectors, axis=0)
    _, singular_values, components = np.linalg.svd(
        distinct - distinct.mean(axis=0), full_matrices=False
    )
    components *= np.sign([max(component, key=abs) for component in components])[
        :, None
    ]
    whitened = (
        (vectors - distinct.mean(axis=0))
        @ components[:num_components].T
        / singular_values[:num_components]
    )
    return (
        whitened * math.sqrt(len(distinct)),
        singular_values[:num_components] ** 2 / (singular_values**2).sum(),
    )


def embeddings(spark, vectors, kind: str = "double"):
    rows = [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]
    return make_df(spark, f"vec_id bigint, embedding array<{kind}>", rows)


def random_correlated_vectors(count: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(5)
    return rng.normal(size=(count, dim)) @ rng.normal(size=(dim, dim))


@pytest.mark.parametrize("block_values", [whitening.BLOCK_VALUES, 100])
def test_whitening_matches_reference_for_integers_with_large_offset(
    spark, block_values
):
    vectors = np.floor(20 * random_correlated_vectors(300, 6)).astype(int) + 10**9
    vectors[::3] = vectors[0]
    df = embeddings(spark, vectors.tolist(), "bigint").repartition(3)
    model = whitening.fit(df, 4, block_values=block_values)
    whitened, explained_variance_ratio = reference_whitening(vectors, 4)

    assert (model.count, model.sums) == (
        201,
        np.unique(vectors, axis=0).sum(axis=0).tolist(),
    )
    assert (
        model.explained == pytest.approx(explained_variance_ratio)
        and model.identity_error < 1e-9
    )
    actual = collect_sorted(
        whitening.transform(df, model, block_values=block_values), "vec_id"
    )
    assert np.array([row.whitened for row in actual]) == pytest.approx(
        whitened, abs=1e-6
    )


def test_matrix_product_has_bounded_blocks_per_partition(spark, monkeypatch):
    partition_sizes = []
    original_multiply = BlockMatrix.multiply

    def multiply_spy(left: BlockMatrix, right: BlockMatrix) -> BlockMatrix:
        left.validate()
        product = original_multiply(left, right)
        partition_sizes.append(product.blocks.glom().map(len).collect())
        return product

    monkeypatch.setattr(BlockMatrix, "multiply", multiply_spy)
    whitening.fit(
        embeddings(spark, random_correlated_vectors(287, 2).tolist()), block_values=4
    )
    assert [
        (sum(block_counts), max(block_counts)) for block_counts in partition_sizes
    ] == [(144, 16)] * 2


def test_transform_preserves_row_alignment_when_block_rows_arrive_out_of_order(spark):
    vectors = random_correlated_vectors(400, 3).astype(np.float32)
    df = embeddings(spark, vectors.tolist(), "float").coalesce(1)
    with without_broadcasts(spark):
        actual = collect_sorted(
            whitening.transform(
                df, whitening.fit(df, block_values=150), block_values=150
            ),
            "vec_id",
        )
    assert np.array([row.whitened for row in actual]) == pytest.approx(
        reference_whitening(vectors.astype(float), 3)[0]
    )


def test_unselected_embedding_column_is_pruned_before_final_join(spark, capsys):
    df = embeddings(spark, random_correlated_vectors(20, 3).tolist())
    whitening.transform(df, whitening.fit(df)).select("vec_id", "whitened").explain(
        "formatted"
    )
    (read_schema,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    )
    assert "array" not in read_schema


def test_drops_invalid_vectors_and_zero_variance_components(spark):
    planar_vectors = [[1, 0, 7], [-1, 0, 7], [0, 1, 7], [0, -1, 7]]
    invalid_vectors = [
        None,
        [],
        [1, 2],
        [3] * 5000,
        *([1, 1, entry] for entry in (None, math.nan, math.inf)),
    ]
    df = with_clashing_columns(
        embeddings(spark, [*planar_vectors, planar_vectors[0], *invalid_vectors])
    )
    df = df.selectExpr(
        "* EXCEPT (vec_id)",
        "int(NULL) AS vec_id",
        "1 AS number",
        "2 AS serial",
        "3 AS whitened",
    )
    model = whitening.fit(df)
    assert (model.count, model.explained.tolist()) == (4, [0.5, 0.5])

    result = whitening.transform(df, model)
    assert (
        result.columns == df.columns
        and collect_tuples(result, "vec_id", "number", "row") == [(None, 1, "mine")] * 5
    )
    whitened = np.array(
        [row.whitened for row in result.dropDuplicates(["embedding"]).collect()]
    )
    assert whitened.T @ whitened / 4 == pytest.approx(np.eye(2))
    assert whitening.transform(df.limit(0), model).isEmpty()


def test_fewer_than_two_distinct_vectors_yield_no_components(spark):
    duplicates_df = embeddings(spark, [[0.1, 2]] * 3)
    empty_df = embeddings(spark, [])
    assert (
        collect_tuples(
            whitening.transform(duplicates_df, whitening.fit(duplicates_df)), "whitened"
        )
        == [([],)] * 3
    )
    assert whitening.transform(empty_df, whitening.fit(empty_df)).isEmpty()


def test_deviation_is_exact_or_null(spark):
    model = whitening.fit(
        embeddings(spark, [[10**15, 0], [10**15 + 1, 0], [10**15, -2]], "bigint")
    )
    df = embeddings(
        spark, [[10**15, 0], [10**15, 10**9], [0, 0], [1], [1, None], None], "bigint"
    )
    actual = [
        row.it
        for row in collect_sorted(
            df.withColumn("it", model.deviation(df.embedding)), "vec_id"
        )
    ]
    assert actual == [1 + 4, 1 + (3 * 10**9 + 2) ** 2, None, None, None, None]
