"""Skew-resistant joins, ranking and fan-outs for data with hot keys.

All of the library's broadcast hints are applied here, guarded by a size check with a shuffle join as the fallback.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.functions.windows import earlier
from gridloom.workspace import is_local, materialize

_MIN_ROWS_PER_SALT_BUCKET = 64
_SALT_BUCKETS_PER_TASK = 4

MAX_BROADCAST_BYTES = 32 << 20
MAX_BROADCAST_ROWS = 500_000
_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")

RANGE_COLUMN = "_range"

# Hourly rows take a few bytes each on disk, so this is roughly one to two million rows.
STORED_BYTES_PER_TASK = 4 << 20
_MAX_PARTITIONS = 20_000
_UNKNOWN_SIZE = (1 << 63) - 1


def get_partition_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, capped at two per core in local mode."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(num_partitions, 2 * spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else num_partitions
    )


def spread(frame: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all tasks before a step that is expensive relative to its input size.

    The partition count is explicit because adaptive query execution (AQE) would coalesce such a small input.
    """
    return frame.repartition(get_partition_count(frame.sparkSession), *keys)


def estimate_partition_count(frame: DataFrame) -> int:
    """Estimate a partition count of at least `get_partition_count` from source file sizes, without reading rows."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    sizes = (
        int(str(source.stats().sizeInBytes()))
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    target_partitions = math.ceil(
        sum(size for size in sizes if size < _UNKNOWN_SIZE) / STORED_BYTES_PER_TASK
    )
    return max(
        min(target_partitions, _MAX_PARTITIONS), get_partition_count(frame.sparkSession)
    )


def repartition_by_size(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition like `spread`, but scale with source file size to keep the data per task roughly constant."""
    return frame.repartition(estimate_partition_count(frame), *keys)


class RangePartitioner:
    """Split `keys` into at most `count` balanced ranges that can partition any table with the same key columns.

    `repartitionByRange` evaluates its input twice, first to sample it. This class samples only the keys, and rows
    look up their range by key hash. The lookup is broadcast if it fits `MAX_BROADCAST_BYTES` at 16 bytes per key.
    """

    def __init__(self, keys: DataFrame, count: int):
        self._digest = F.xxhash64(
            *(F.col(name).try_cast(dtype) for name, dtype in keys.dtypes)
        )
        partitioned_keys = keys.repartitionByRange(count, *keys.columns).withColumn(
            RANGE_COLUMN, F.spark_partition_id()
        )
        range_lookup = materialize(
            partitioned_keys.groupBy(self._digest.alias("_digest")).agg(
                F.min(RANGE_COLUMN).alias(RANGE_COLUMN)
            )
        )
        self._places = (
            F.broadcast(range_lookup)
            if 16 * range_lookup.count() <= MAX_BROADCAST_BYTES
            else range_lookup.hint("merge")
        )
        self._count = count

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition rows by range, adding the range ID as `RANGE_COLUMN`. Unknown keys go to the first partition."""
        assigned = (
            rows.withColumn("_digest", self._digest)
            .join(self._places, "_digest", "left")
            .drop("_digest")
        )
        return assigned.fillna({RANGE_COLUMN: 0}).repartitionById(
            self._count, F.col(RANGE_COLUMN)
        )


@dataclass(frozen=True)
class FanOut:
    """A deferred join that produces one row per hour and asset, stored as its two much smaller inputs.

    Callers can shuffle or sort the inputs instead of the joined result. `finish` must be a row-wise transformation.
    """

    hours: DataFrame
    assets: DataFrame
    keys: Sequence[str]
    finish: Callable[[DataFrame], DataFrame]

    def rows(self) -> DataFrame:
        """Return the joined table. The sort-merge join leaves each partition sorted by `keys`."""
        return self.finish(self.hours.join(self.assets.hint("merge"), list(self.keys)))

    def transform(self, step: Callable[..., DataFrame], *arguments) -> "FanOut":
        """Chain a row-wise transformation, like `DataFrame.transform`."""
        return replace(
            self, finish=lambda joined: step(self.finish(joined), *arguments)
        )


def as_rows(table: DataFrame | FanOut) -> DataFrame:
    """Return `table` as a DataFrame, expanding it if it is a `FanOut`."""
    return table.rows() if isinstance(table, FanOut) else table


def fits_broadcast(frame: DataFrame) -> bool:
    """Check whether `frame` is within the session's broadcast threshold, `MAX_BROADCAST_BYTES` and `MAX_BROADCAST_ROWS`.

    The optimizer's estimate reflects compressed bytes and unexploded arrays, so it is only used to reject large
    inputs cheaply. Otherwise, rows and bytes are measured, stopping as soon as the row limit is exceeded.
    """
    estimated_bytes = int(
        str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if estimated_bytes > _get_broadcast_threshold(frame.sparkSession):
        return False
    variable_columns = [
        frame[index]
        for index, (_, dtype) in enumerate(frame.dtypes)
        if dtype.startswith(_VARIABLE_WIDTH_TYPES)
    ]
    row_bytes = F.lit(8 * len(frame.columns)) + sum(
        F.zeroifnull(F.octet_length(column.cast("string")))
        for column in variable_columns
    )
    row_sizes = frame.select(row_bytes.alias("width")).limit(MAX_BROADCAST_ROWS + 1)
    row_count, total_bytes = row_sizes.selectExpr(
        "count(*)", "coalesce(sum(width), 0)"
    ).collect()[0]
    return row_count <= MAX_BROADCAST_ROWS and total_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Hint the smaller side of an unskewed join: broadcast if it fits, otherwise sort-merge, which can spill to disk."""
    return F.broadcast(frame) if fits_broadcast(frame) else frame.hint("merge")


def lookup_join(facts: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join unskewed hourly rows to a lookup, broadcasting it if it fits and otherwise repartitioning both sides.

    Hourly rows compress about tenfold in a shuffle, so coalescing by size would leave too many rows to sort per task.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys))
    return spread(facts, *keys).join(spread(lookup, *keys).hint("merge"), list(keys))


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter rows with a null-safe semi join on all columns of `keys`. Use `left_anti` for the unmatched rows."""
    key_structs = broadcast_if_small(keys.select(F.struct(*keys.columns).alias("_key")))
    return rows.join(key_structs, F.struct(*keys.columns) == F.col("_key"), how)


def prefilter_tables(
    tables: Sequence[DataFrame], filter_keys: DataFrame
) -> Sequence[DataFrame]:
    """Filter each table to `filter_keys` at scan time, if the keys are small enough to broadcast.

    Otherwise the tables are returned unchanged, so use this only before a join that would drop the same rows.
    """
    if not fits_broadcast(filter_keys):
        return tables
    return [
        table.join(F.broadcast(filter_keys), filter_keys.columns, "left_semi")
        for table in tables
    ]


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a fact table that may have hot keys (such as a file, run or parent) to a lookup with few rows per key.

    A small lookup is broadcast, which avoids skew entirely. Otherwise, facts are counted by key and each hot key is
    salted with a hash of `spread_by`, using a bucket count proportional to its size. `how` must be `inner`, `left`,
    `left_semi` or `left_anti`.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return _join_with_salted_hot_keys(facts, lookup, list(keys), spread_by, how)


def fan_out_join(
    consumers: DataFrame,
    shared: DataFrame,
    keys: Sequence[str],
    user_keys: Sequence[str],
) -> DataFrame:
    """Join each consumer row to all shared rows for its key. A key (a zone or parent) can have any number of consumers.

    The output is much larger than the input, so AQE cannot detect the skew in advance.
    """
    if fits_broadcast(consumers):
        return shared.join(F.broadcast(consumers), list(keys))
    joined = _join_with_salted_hot_keys(
        consumers, shared, list(keys), user_keys, "inner"
    )
    return joined.select(*dict.fromkeys([*keys, *shared.columns, *consumers.columns]))


def with_running_count(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str | Column], count: str
) -> DataFrame:
    """Add `count_before`, the sum of `count` over a group's preceding rows, and `count_all`, the group total.

    A plain window would process each group in a single task. Instead, rows are range-partitioned evenly and each
    row's running sum within its partition is added to the totals of the preceding partitions. `order` must be
    unique within a group.
    """
    partitioned = materialize(
        frame.repartitionByRange(*keys, *order).withColumn(
            "_piece", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    partition_offsets = (
        partitioned.groupBy(*keys, "_piece")
        .agg(F.sum(count).alias("_size"))
        .select(
            *keys,
            "_piece",
            F.sum("_size")
            .over(earlier(group_window.orderBy("_piece")))
            .alias("_before_piece"),
            F.sum("_size").over(group_window).alias("count_all"),
        )
    )
    local_running_sum = F.sum(count).over(
        earlier(Window.partitionBy(*keys, "_piece").orderBy(*order))
    )
    return (
        partitioned.join(partition_offsets, [*keys, "_piece"], "left")
        .withColumn(
            "count_before",
            F.coalesce("_before_piece", F.lit(0))
            + F.coalesce(local_running_sum, F.lit(0)),
        )
        .drop("_piece", "_before_piece")
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    static_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    effective_threshold = (
        spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
        or static_threshold
    )
    if "-" in static_threshold + effective_threshold:
        return -1
    return getattr(
        spark.sparkContext._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(effective_threshold)


def _join_with_salted_hot_keys(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Join by salting the hot keys of `facts` and replicating only those keys' `lookup` rows to each salt bucket.

    A key is hot if it exceeds one bucket's share of all rows. There are therefore fewer hot keys than buckets,
    which bounds the size of the broadcast. Rows with a null key never match, so they can go to any bucket.
    """
    total_buckets = _SALT_BUCKETS_PER_TASK * get_partition_count(facts.sparkSession)
    key_counts = facts.groupBy(*keys).agg(F.count("*").alias("_rows"))
    rows_per_bucket = key_counts.selectExpr(
        f"greatest(sum(_rows) / {total_buckets}, {_MIN_ROWS_PER_SALT_BUCKET})"
    ).scalar()
    hot_keys = key_counts.select(
        *keys, F.ceil(F.col("_rows") / rows_per_bucket).alias("_lanes")
    ).where("_lanes > 1")
    hot_keys = F.broadcast(materialize(hot_keys))
    num_buckets = F.coalesce("_lanes", F.lit(1))
    has_null_key = F.expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
    salt = F.pmod(
        F.xxhash64(*spread_by),
        F.when(has_null_key, total_buckets).otherwise(num_buckets),
    )
    salted = facts.join(hot_keys, keys, "left").withColumn("_lane", salt).drop("_lanes")
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(
        replicated.drop("_lanes").hint("merge"), [*keys, "_lane"], how
    ).drop("_lane")
