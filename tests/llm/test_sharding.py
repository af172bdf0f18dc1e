"""Test sharding against the optimal contiguous partition found by dynamic programming."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridloom.llm import sharding
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support import make_df, collect_tuples


def min_shard_capacity(sizes: list[int], num_shards: int) -> int:
    prefix_sums = np.cumsum([0, *sizes])
    min_capacities = prefix_sums
    for _ in range(num_shards - 1):
        min_capacities = np.array(
            [
                np.maximum(min_capacities[: n + 1], total - prefix_sums[: n + 1]).min()
                for n, total in enumerate(prefix_sums)
            ]
        )
    return min_capacities[-1]


def shard_by_text(docs, num_shards: int):
    return sharding.assign_shards(
        docs,
        num_shards,
        sharding.text_size(F.col("text")),
        F.col("text"),
        F.col("doc_id"),
    )


@pytest.mark.parametrize(
    ("groups", "key_bits", "shards", "heavy"),
    [
        (5000, 60, 8, 0),
        (5000, 60, 37, 0),
        (3000, 60, 8, 200_000),
        (2000, 14, 5, 9000),
        (3, 60, 8, 0),
        (50, 60, 1, 0),
    ],
)
def test_boundaries_minimize_max_shard_size(spark, groups, key_bits, shards, heavy):
    rng = random.Random(groups + shards)
    keys = sorted(rng.sample(range(2**key_bits), groups))
    sizes = [int(rng.paretovariate(2) * 50) for _ in keys]
    sizes[groups // 3] += heavy
    sizes_df = make_df(
        spark,
        "key long, size long",
        [{"key": key, "size": size} for key, size in zip(keys, sizes)],
    )
    shard_sizes, approx_shard_sizes = (
        np.bincount(
            np.searchsorted(
                sharding.find_shard_boundaries(sizes_df, shards, tolerance),
                keys,
                "right",
            ),
            sizes,
            shards,
        )
        for tolerance in (0, 0.02)
    )
    assert len(shard_sizes) == shards and shard_sizes.max() == min_shard_capacity(
        sizes, shards
    )
    assert np.count_nonzero(shard_sizes) == min(shards, groups)
    assert approx_shard_sizes.max() <= shard_sizes.max() + 0.02 * shard_sizes.mean()


def test_duplicate_texts_share_a_shard_and_slots_are_contiguous(spark):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(prose(n % 700, 30) for n in range(1000)),
        *["hot"] * 500,
    ]
    docs = with_clashing_columns(
        documents(spark, texts, doc_id=[n // 2 or None for n in range(len(texts))])
    )
    sharded_df = shard_by_text(docs.withColumn("shard", F.lit("old")), 8)
    assert collect_tuples(sharded_df.drop("shard", "slot")) == collect_tuples(docs)

    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    text_shard_pairs = set()
    for text, shard, slot in collect_tuples(sharded_df, "text", "shard", "slot"):
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += len((text or "").encode()) + 1
        text_shard_pairs.add((text, shard))
    assert len(text_shard_pairs) == len(set(texts)) and sorted(slots_by_shard) == list(
        range(8)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 2000
    assert collect_tuples(shard_by_text(docs.repartition(5), 8)) == collect_tuples(
        sharded_df
    )


def test_empty_input(spark):
    assert shard_by_text(documents(spark, []), 8).isEmpty()


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    written_df = sharding.write_shards(
        documents(spark, map(prose, range(200))), f"{tmp_path}/out", 3
    )
    for shard, count in collect_tuples(written_df.groupBy("shard").count()):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(count))
