"""Tests for hard negative mining against a brute-force, all-pairs reference."""

import math
import random

import pytest
from pyspark.sql import functions as F

from gridloom.errors import InputError
from gridloom.llm import hard_negatives
from tests.llm.corpus import with_clashing_columns
from tests.support import make_df, collect_tuples, without_broadcasts

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label string"


def reference_triplets(
    rows, anchor_ids, positives=5, negatives=5, window_pct=(80, 100), scale=256
) -> list[tuple]:
    vectors = {
        key: [math.floor(scale * float(value)) for value in vector]
        for key, vector, _ in rows
    }
    labels = {key: label for key, _, label in rows}
    (low, high), triplets = window_pct, []
    for anchor in anchor_ids:
        scores = {
            key: sum(a * b for a, b in zip(vectors[anchor], vector))
            for key, vector in vectors.items()
        }
        ranked = sorted(scores, key=lambda key: (-scores[key], key))
        for positive in [
            key for key in ranked if labels[key] == labels[anchor] and key != anchor
        ][:positives]:
            in_window = [
                key
                for key in ranked
                if low * scores[positive]
                <= 100 * scores[key]
                <= high * scores[positive]
            ]
            negative_ids = [key for key in in_window if labels[key] != labels[anchor]][
                :negatives
            ]
            triplets += [
                (anchor, positive, n, key, scores[positive], scores[key])
                for n, key in enumerate(negative_ids, 1)
            ]
    return sorted(triplets)


def embeddings(spark, rows):
    return make_df(
        spark,
        EMBEDDING_SCHEMA,
        [dict(zip(("vec_id", "embedding", "label"), row)) for row in rows],
    )


def random_rows(seed: int, n_rows: int, dim: int) -> list[tuple]:
    """Generate skewed rows: about half share one label, some labels are rare, and a third have the same vector."""
    rng = random.Random(seed)
    labels = ["hot"] * 30 + list("abc") * 8 + [f"rare {n}" for n in range(6)]
    vectors = [[rng.uniform(-1, 1) for _ in range(dim)] for _ in range(n_rows)]
    return [
        (i - 9, vectors[i if i % 3 else 0], rng.choice(labels)) for i in range(n_rows)
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"scale": 2},
        {"scale": 1 << 20, "window_pct": (50, 95), "positives": 9, "negatives": 2},
        {"scale": 1 << 29, "window_pct": (0, 130), "positives": 1, "negatives": 40},
    ],
)
def test_triplets_match_brute_force_reference(spark, options):
    rows = random_rows(1, 300, 4)
    expected = reference_triplets(
        rows, [key for key, *_ in rows if key % 4 == 0], **options
    )
    assert expected
    assert (
        collect_tuples(
            hard_negatives.mine(
                embeddings(spark, rows), F.col("vec_id") % 4 == 0, **options
            )
        )
        == expected
    )


def test_triplets_are_independent_of_block_partitioning(spark):
    rows = random_rows(2, 4500, 3)
    expected = reference_triplets(
        rows, [key for key, *_ in rows if key % 15 == 1], scale=30
    )
    is_anchor = F.pmod("vec_id", F.lit(15)) == 1
    with without_broadcasts(spark):
        for block_values in (hard_negatives.BLOCK_VALUES, 3000):
            triplets_df = hard_negatives.mine(
                embeddings(spark, rows), is_anchor, scale=30, block_values=block_values
            )
            assert collect_tuples(triplets_df) == expected


def test_no_task_reads_full_table_when_blocks_saturate_cluster(spark, monkeypatch):
    rows = random_rows(4, 600, 7)
    df = embeddings(spark, rows)
    partition_sizes = []
    original_repartition = type(df).repartitionById

    def repartition_spy(*args):
        partitioned_df = original_repartition(*args)
        partition_sizes.extend(
            size
            for _, size in partitioned_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        return partitioned_df

    monkeypatch.setattr(type(df), "repartitionById", repartition_spy)
    triplets_df = hard_negatives.mine(df, F.col("vec_id") % 100 == 0, block_values=120)
    assert collect_tuples(triplets_df) == reference_triplets(rows, range(0, 591, 100))
    assert max(partition_sizes) < len(rows) / 3


def test_overlapping_score_windows_share_negatives_and_have_inclusive_bounds(spark):
    scores = {
        1: (100, "a"),
        2: (90, "a"),
        3: (-5, "a"),
        4: (101, "b"),
        5: (100, "b"),
        6: (85, "b"),
        7: (85, "c"),
    }
    scores |= {8: (72, "b"), 9: (71, "b"), 10: (-5, "b")}
    rows = [
        (0, [1], "a"),
        *((key, [score], label) for key, (score, label) in scores.items()),
    ]
    triplets_df = hard_negatives.mine(
        embeddings(spark, rows), F.col("vec_id") == 0, negatives=3, scale=1
    )
    assert collect_tuples(triplets_df, "positive_id", "rank", "negative_id") == [
        *((1, rank, key) for rank, key in enumerate([5, 6, 7], 1)),
        *((2, rank, key) for rank, key in enumerate([6, 7, 8], 1)),
    ]


def test_ignores_invalid_rows_and_deduplicates_input(spark):
    valid_rows = [
        *random_rows(3, 40, 3),
        (100, [], "a"),
        (101, [0.5], "b"),
        (102, [0.3] * 5000, "hot"),
    ]
    invalid_vectors = [[1, 1, value] for value in (None, math.nan, math.inf, -math.inf)]
    invalid_rows = [
        (200, None, "a"),
        (201, [1, 1, 1], None),
        (None, [1, 1, 1], "a"),
        (101, [0.9], "a"),
    ]
    df = embeddings(
        spark,
        [
            *valid_rows,
            *valid_rows,
            *invalid_rows,
            *((300 + n, vector, "a") for n, vector in enumerate(invalid_vectors)),
        ],
    )
    clashing_df = with_clashing_columns(df).selectExpr(
        "*", "1 AS id", "2 AS vector", "3 AS is_anchor", "4 AS score"
    )
    assert collect_tuples(
        hard_negatives.mine(clashing_df, F.lit(True))
    ) == reference_triplets(valid_rows, [key for key, *_ in valid_rows])


def test_returns_no_triplets_without_anchors_or_negatives(spark):
    df = embeddings(spark, [(0, [1], "a"), (1, [1], "a")])
    for input_df, is_anchor in ((df.limit(0), True), (df, None), (df, True)):
        assert hard_negatives.mine(input_df, F.lit(is_anchor)).isEmpty()


def test_raises_when_scores_would_overflow(spark):
    with pytest.raises(InputError, match="smaller scale"):
        hard_negatives.mine(embeddings(spark, [(0, [1e30], "a")]), F.lit(True))
