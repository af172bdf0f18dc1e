"""Partition a corpus into shards, minimising the largest shard, using only DataFrame operations.

Groups that must be co-located are sorted by hash, which also randomises their order, and each shard is a contiguous
hash range. Binary search finds the minimum capacity at which a greedy pass fits all groups.

The search runs on the sizes of about a thousand hash ranges rather than on individual groups. It assumes that a
multi-group range can be split anywhere, which gives a lower bound on the capacity. Spark then splits the ranges that
contain a shard boundary, and the search repeats. Once every boundary falls between groups, the capacity is both
feasible and minimal.
"""

import json
import math
from bisect import bisect_left, bisect_right
from itertools import accumulate, compress
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.errors import InputError
from gridloom.functions.columns import named
from gridloom.operators.skew import with_running_count
from gridloom.workspace import materialize

_KEY_BITS = 60
_FANOUT_BITS = 10
_TOP_SHIFT = _KEY_BITS - _FANOUT_BITS
_RANGES_PER_PASS = 1 << 14
_MIN_SUBRANGES = 8


class _KeyRange(NamedTuple):
    first_key: int
    last_key: int
    size: int


def text_size(text: Column) -> Column:
    """Return the text's length in UTF-8 bytes (0 if null), plus one byte for a separator."""
    return F.zeroifnull(F.octet_length(text)).cast("long") + 1


def assign_shards(
    df: DataFrame,
    shards: int,
    size: Column,
    group_key: Column,
    row_id: Column,
    tolerance: float = 0.0,
) -> DataFrame:
    """Add zero-based `shard` and `slot` (position within the shard) columns, replacing any existing ones.

    Rows with the same `group_key`, including null, share a shard. A null or negative `size` counts as 0. Among the
    boundaries that achieve the minimum capacity, those closest to an even split are chosen. Shards are empty only if
    there are too few groups to fill them. Slots are ordered by a hash of `row_id` to scatter copies within a shard;
    duplicate rows each get their own slot. Empty input returns no rows.

    Each boundary depends on all previous ones, so the number of ranges to aggregate is quadratic in `shards` but
    independent of the row count. Above roughly a hundred shards, set `tolerance`: the fraction of the average shard
    size by which the largest shard may exceed the optimum.
    """
    if shards < 1:
        raise InputError("there must be at least one shard")
    keyed_df = materialize(
        df.select(
            *named(
                row=F.struct("*"),
                key=F.shiftrightunsigned(F.xxhash64(group_key), 64 - _KEY_BITS),
                size=F.greatest(size.cast("long"), F.lit(0)),
                draw=F.xxhash64(row_id, group_key),
            )
        )
    )
    sharded_df = keyed_df.select(
        "row",
        "draw",
        *named(
            shard=_shard_lookup_sql(find_shard_boundaries(keyed_df, shards, tolerance)),
            one="1",
        ),
    )
    ranked_df = with_running_count(sharded_df, ["shard"], ["draw"], "one")
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return ranked_df.select(
        *passthrough_cols, "shard", F.col("count_before").alias("slot")
    )


def write_shards(
    docs: DataFrame, path: str, shards: int, tolerance: float = 0.0
) -> DataFrame:
    """Write documents to a new directory partitioned by shard, and return a DataFrame that reads it.

    Identical texts share a shard. Multiple tasks write each shard; reading its files in name order gives slot order.
    """
    sharded_df = assign_shards(
        docs,
        shards,
        text_size(F.col("text")),
        F.col("text"),
        F.col("doc_id"),
        tolerance,
    )
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def find_shard_boundaries(
    keyed_df: DataFrame, shards: int, tolerance: float = 0.0
) -> list[int]:
    """Return the first key of each shard after shard 0, given rows with a 60-bit `key` and a `size`."""
    ranges, radius = _collect_range_stats(keyed_df, f"shiftright(key, {_TOP_SHIFT})"), 1
    split_threshold = tolerance * sum(size for _, _, size in ranges) / shards
    while True:
        cumulative = _CumulativeRanges(ranges, split_threshold)
        cuts = cumulative.cuts(shards)
        unresolved = sorted(
            {
                bisect_right(cumulative.ends, cut) - 1
                for cut in cuts
                if cumulative.divides_range(cut)
            }
        )
        if not unresolved:
            indices = (bisect_left(cumulative.ends, cut) for cut in cuts)
            return [
                ranges[index].first_key if index < len(ranges) else 1 << _KEY_BITS
                for index in indices
            ]
        # Boundaries shift as ranges are refined, so each pass also splits a growing number of neighbouring ranges.
        split_mask = [
            divisible
            and bisect_left(unresolved, index - radius)
            < bisect_right(unresolved, index + radius)
            for index, divisible in enumerate(cumulative.divisible)
        ]
        unsplit = (
            key_range
            for key_range, should_split in zip(ranges, split_mask, strict=True)
            if not should_split
        )
        ranges = sorted(
            [
                *unsplit,
                *_split_ranges(
                    keyed_df, list(compress(ranges, split_mask)), split_threshold
                ),
            ]
        )
        radius = min(4 * radius, shards)


class _CumulativeRanges:
    """Prefix sums of key range sizes. A position is a cumulative size from the start of the first range."""

    def __init__(self, ranges: list[_KeyRange], split_threshold: float):
        self.divisible = [
            first_key < last_key and size > split_threshold
            for first_key, last_key, size in ranges
        ]
        self.ends = [0, *accumulate(size for _, _, size in ranges)]
        self.total = self.ends[-1]

    def cuts(self, shards: int) -> list[int]:
        """Return the end position of every shard except the last, at the minimum capacity."""
        capacity = bisect_left(
            range(self.total + 1),
            True,
            key=lambda candidate: self._fits(candidate, shards),
        )
        # A backward greedy pass gives the earliest end for each shard that still lets the remaining data fit.
        earliest_ends = [self.total]
        for _ in range(shards - 1):
            earliest_ends.append(self._boundaries(earliest_ends[-1] - capacity)[1])
        cuts = [0]
        for remaining in range(shards, 1, -1):
            start = cuts[-1]
            target = start + max((self.total - start) // remaining, 1)
            before, after = self._boundaries(target)
            nearest = (
                before
                if start < before and target - before <= after - target
                else after
            )
            cuts.append(
                min(
                    max(nearest, earliest_ends[remaining - 1]),
                    self._boundaries(start + capacity)[0],
                )
            )
        return cuts[1:]

    def divides_range(self, position: int) -> bool:
        """Return whether a position is strictly inside a range, and so may not be on a group boundary."""
        return self.ends[bisect_left(self.ends, position)] != position

    def _fits(self, capacity: int, shards: int) -> bool:
        position = 0
        for _ in range(shards):
            position = self._boundaries(position + capacity)[0]
        return position == self.total

    def _boundaries(self, position: int) -> tuple[int, int]:
        """Return the nearest valid cut points at or before `position` and at or after it."""
        position = min(max(position, 0), self.total)
        index = bisect_right(self.ends, position) - 1
        if self.ends[index] == position or self.divisible[index]:
            return position, position
        return self.ends[index], self.ends[index + 1]


def _collect_range_stats(keyed_df: DataFrame, *group_exprs: str) -> list[_KeyRange]:
    aggregates = named(first_key="min(key)", last_key="max(key)", size="sum(size)")
    stats_df = (
        keyed_df.groupBy(*map(F.expr, group_exprs))
        .agg(*aggregates)
        .select(*_KeyRange._fields)
    )
    return sorted(_KeyRange(*row) for row in stats_df.collect())


def _split_ranges(
    keyed_df: DataFrame, ranges: list[_KeyRange], split_threshold: float
) -> list[_KeyRange]:
    """Collect subrange statistics. Only ranges near shard boundaries are broadcast, so `shards` bounds their count."""
    max_parts = (
        math.ceil(2 * max(size for _, _, size in ranges) / split_threshold)
        if split_threshold
        else math.inf
    )
    n_parts = min(
        1 << _FANOUT_BITS,
        max(_RANGES_PER_PASS // len(ranges), _MIN_SUBRANGES),
        max_parts,
    )
    bounds = F.lit(
        json.dumps([{"low": first, "high": last} for first, last, _ in ranges])
    )
    bounds_df = keyed_df.sparkSession.range(1).select(
        F.inline(F.from_json(bounds, "array<struct<low: long, high: long>>"))
    )
    in_range = F.expr(
        f"shiftright(key, {_TOP_SHIFT}) = shiftright(low, {_TOP_SHIFT}) AND key BETWEEN low AND high"
    )
    return _collect_range_stats(
        keyed_df.join(F.broadcast(bounds_df), in_range),
        "low",
        f"(key - low) DIV ((high - low) DIV {n_parts} + 1)",
    )


def _shard_lookup_sql(boundaries: list[int], first_shard: int = 0) -> str:
    """Build a SQL expression that maps `key` to its shard by binary search over the boundaries."""
    if not boundaries:
        return str(first_shard)
    mid = len(boundaries) // 2
    left_sql = _shard_lookup_sql(boundaries[:mid], first_shard)
    right_sql = _shard_lookup_sql(boundaries[mid + 1 :], first_shard + mid + 1)
    return f"if(key < {boundaries[mid]}L, {left_sql}, {right_sql})"
