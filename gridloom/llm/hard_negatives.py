"""Hard negative mining for contrastive training: find rows of other labels scoring just below an anchor's positives.

Each positive defines a score window, and an anchor's windows overlap. Their upper bounds split the score range into
disjoint buckets called *slots*, so a candidate belongs to one slot even if several windows contain it. Each task keeps
the top k rows per slot. A window's negatives come from merging its own slot and all lower slots in descending order.

The search is exact. Anchors are hash-partitioned into blocks and all rows into stripes, both of bounded size. Each
task holds one block in memory and streams one stripe, so the full score matrix is never stored or shuffled, and a hot
label does not cause task skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.errors import InputError
from gridloom.functions.columns import named
from gridloom.llm.texts import run_starts
from gridloom.llm.vectors import is_finite, max_abs, matrix, quantise
from gridloom.operators.skew import get_partition_count
from gridloom.tasks import register_pickle_by_value
from gridloom.workspace import materialize

register_pickle_by_value(__name__)

BLOCK_VALUES = 1 << 24

# A stripe is streamed rather than held in memory, so it can contain this many times more values than a block.
_BLOCKS_PER_STRIPE = 8
_MIN_STRIPE_ROWS = 2000
_ROW_BATCH_SIZE_BOUNDS = (16, 2048)
_ANCHOR_BATCH_SIZE = 256
_CANDIDATE_COLUMNS = ("anchor_id", "slot", "score", "id")
_SCORE_BOUND = 1 << 62
# The fastest dtype that multiplies and adds integers exactly below each bound.
_EXACT_DTYPE_BY_BOUND = {1 << 24: "float32", 1 << 53: "float64", _SCORE_BOUND: "int64"}


def mine(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    window_pct: tuple[int, int] = (80, 100),
    scale: float = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Mine (anchor, positive, hard negative) training triplets.

    Returns `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    Scores are inner products of vectors quantised as `floor(scale * element)`. An anchor's positives are the
    top-scoring other rows with the same label. Each positive is paired with the top-scoring rows of other labels
    within `window_pct` percent of its score (inclusive), so a positive scoring below zero gets no negatives. Ties are
    broken by the smaller `key`, which must be an integer. `block_values` bounds each task's memory use and input size
    without affecting the result.

    Rows with a null key, label or vector, or with a null or non-finite element, are dropped. Shorter vectors are
    zero-padded. Rows are deduplicated by key, keeping the greatest (label, vector). Other columns are ignored, and
    empty input returns no rows. Raises `InputError` if scores could exceed 62 bits.
    """
    low_pct, high_pct = window_pct
    if min(positives, negatives) < 1 or not 0 <= low_pct <= high_pct <= 200:
        raise InputError(
            "ask for at least one positive and one negative, within a window between 0 and 200 percent"
        )
    grid = _Grid.of(
        _prepare_vectors(rows, is_anchor, scale, key, vector, label),
        positives * negatives,
        block_values,
    )

    single_slot_anchors = grid.anchors.withColumn(
        "edges", F.lit([_SCORE_BOUND, -_SCORE_BOUND])
    )
    windows = materialize(
        _build_score_windows(
            grid.best_per_slot(single_slot_anchors, positives, same_label=True),
            positives,
            *window_pct,
        )
    )
    anchors_with_edges = grid.anchors.join(
        windows.selectExpr("anchor_id AS id", "edges"), "id"
    )
    return _select_negatives(
        windows,
        grid.best_per_slot(anchors_with_edges, negatives, same_label=False),
        negatives,
    )


def _prepare_vectors(
    rows: DataFrame, is_anchor: Column, scale: float, key: str, vector: str, label: str
) -> DataFrame:
    fields = named(
        label=rows[label],
        vector=quantise(rows[vector], scale),
        is_anchor=is_anchor.eqNullSafe(True),
    )
    return (
        rows.where(
            rows[key].isNotNull() & rows[label].isNotNull() & is_finite(rows[vector])
        )
        .groupBy(rows[key].cast("bigint").alias("id"))
        .agg(F.max(F.struct(*fields)).alias("row"))
        .select("id", "row.*")
    )


def _build_score_windows(
    top_positives: DataFrame, n_slots: int, low_pct: int, high_pct: int
) -> DataFrame:
    """Return each anchor's non-empty score `windows` and its slot `edges` in descending order.

    Slot n covers the interval (edges[n + 1], edges[n]]. Anchors with fewer windows are padded with leading empty slots.
    """
    with_bounds = top_positives.selectExpr(
        "*",
        f"bigint(ceil(CAST(score AS decimal(20)) * {low_pct} / 100)) AS lower",
        f"bigint(floor(CAST(score AS decimal(20)) * {high_pct} / 100)) AS upper",
    )
    return (
        with_bounds.where("lower <= upper")
        .groupBy("anchor_id")
        .agg(
            *named(
                found="sort_array(collect_list(struct(score, id, lower, upper)), false)"
            )
        )
        .withColumn("unused", n_slots - F.size("found"))
        .selectExpr(
            "anchor_id",
            "transform(found, (it, n) -> struct(it.id, it.score, it.lower, n + unused AS slot)) AS windows",
            "concat(array_repeat(found[0].upper, unused), found.upper, array(array_min(found.lower) - 1)) AS edges",
        )
    )


def _select_negatives(
    windows: DataFrame, candidates: DataFrame, negatives: int
) -> DataFrame:
    """Select the top negatives within each positive's score window.

    Slots are disjoint and descending, so merging a window's slot with all lower ones gives a suffix of one sorted list.
    """
    sorted_expr = "sort_array(collect_list(struct(slot, -score AS lack, id, score)))"
    suffix_expr = (
        "filter(kept, row -> row.slot >= positive.slot AND row.score >= positive.lower)"
    )
    return (
        candidates.groupBy("anchor_id")
        .agg(*named(kept=sorted_expr))
        .join(windows, "anchor_id")
        .selectExpr("anchor_id", "kept", "explode(windows) AS positive")
        .selectExpr(
            "anchor_id",
            "positive",
            f"posexplode(slice({suffix_expr}, 1, {negatives})) AS (place, negative)",
        )
        .selectExpr(
            "anchor_id",
            "positive.id AS positive_id",
            "place + 1 AS rank",
            "negative.id AS negative_id",
            "positive.score AS positive_score",
            "negative.score AS negative_score",
        )
    )


@dataclass(frozen=True)
class _Grid:
    """The input rows and the block-by-stripe partitioning used to score them against the anchors."""

    rows: DataFrame
    blocks: int
    stripes: int
    score_type: str

    @classmethod
    def of(
        cls, valid_rows: DataFrame, candidates_per_anchor: int, block_values: int
    ) -> "_Grid":
        rows = materialize(valid_rows)
        score_bound = F.coalesce(
            max_abs(F.col("vector")) ** 2 * F.array_size("vector"), F.lit(math.inf)
        )
        stats = named(
            rows="count(*)",
            values="coalesce(sum(1 + array_size(vector)), 0)",
            anchors="count_if(is_anchor)",
            width="coalesce(max(CASE WHEN is_anchor THEN size(vector) END), 0)",
            greatest_score=F.zeroifnull(F.max(score_bound)),
        )
        n_rows, n_values, n_anchors, width, max_score = rows.select(*stats).first()
        if max_score >= _SCORE_BOUND:
            raise InputError(
                "these vectors are too long for 64-bit scores; choose a smaller scale"
            )
        if max_score < 1 << 30:
            rows = rows.withColumn("vector", F.col("vector").cast("array<smallint>"))
        n_blocks = max(
            1, math.ceil(n_anchors * (width + 2 * candidates_per_anchor) / block_values)
        )
        stripes_for_parallelism = min(
            math.ceil(get_partition_count(rows.sparkSession) / n_blocks),
            n_rows // _MIN_STRIPE_ROWS + 1,
        )
        n_stripes = max(
            stripes_for_parallelism,
            math.ceil(n_values / (_BLOCKS_PER_STRIPE * block_values)),
        )
        return cls(
            rows,
            n_blocks,
            n_stripes,
            next(
                dtype
                for bound, dtype in _EXACT_DTYPE_BY_BOUND.items()
                if max_score < bound
            ),
        )

    @property
    def anchors(self) -> DataFrame:
        return self.rows.where("is_anchor")

    def best_per_slot(
        self, anchors: DataFrame, keep: int, same_label: bool
    ) -> DataFrame:
        """Return the top `keep` rows in each slot defined by an anchor's `edges`.

        Candidates share the anchor's label if `same_label` is true, and have any other label otherwise.
        """
        n_blocks = self.blocks
        n_stripes = self.stripes
        columns = ("id", "label", "vector")
        build_side = anchors.selectExpr(
            *columns,
            "edges",
            f"pmod(hash(id), {n_blocks}) AS block",
            f"explode(sequence(0, {n_stripes - 1})) AS stripe",
        )
        stream_side = self.rows.selectExpr(
            *columns,
            "NULL",
            f"explode(sequence(0, {n_blocks - 1}))",
            f"pmod(hash(id), {n_stripes})",
        )
        local_top_k = partial(
            _top_k_in_partition,
            keep=keep,
            same_label=same_label,
            score_type=self.score_type,
        )
        rank = F.row_number().over(
            Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
        )
        return (
            build_side.union(stream_side)
            .repartitionById(
                n_blocks * n_stripes, F.col("block") * n_stripes + F.col("stripe")
            )
            .sortWithinPartitions(F.isnull("edges"), "id")
            .select(*columns, "edges")
            .mapInArrow(
                local_top_k, ", ".join(f"{name} bigint" for name in _CANDIDATE_COLUMNS)
            )
            .withColumn("place", rank)
            .where(F.col("place") <= keep)
            .drop("place")
        )


def _top_k_in_partition(
    batches: Iterator[pa.RecordBatch], **settings
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's top k rows per slot. The input must be anchors first, then candidates sorted by id."""
    anchors, combiner = [], None
    for batch in batches:
        n_anchors = len(batch) - batch["edges"].null_count
        if n_anchors:
            anchors.append(batch[:n_anchors])
        if anchors and n_anchors < len(batch):
            combiner = combiner or _TopKCombiner(
                pa.Table.from_batches(anchors), **settings
            )
            combiner.add(batch[n_anchors:])
    if combiner:
        yield from combiner.kept().to_batches(1 << 16)


class _TopKCombiner:
    """Running top-k candidates per slot for one block of anchors.

    Empty entries use the slot's lower edge as a sentinel, which a candidate must exceed like any other score.
    Candidates arrive sorted by id, so the existing entry wins a tie.
    """

    def __init__(self, anchors: pa.Table, keep: int, same_label: bool, score_type: str):
        anchors = anchors.sort_by("label")
        self._same_label = same_label
        self._score_type = score_type
        self._seen = 0
        self._known_labels = pc.unique(anchors["label"])
        self._width = max(pc.max(pc.list_value_length(anchors["vector"])).as_py(), 1)
        self._anchor_ids, self._labels, self._vectors = self._unpack(anchors)
        self._edges = matrix(anchors["edges"], len(anchors["edges"][0]))
        self._scores = np.repeat(self._edges[:, 1:, None], keep, axis=2)
        self._ids = np.zeros_like(self._scores)

    def add(self, rows: pa.RecordBatch) -> None:
        """Score rows against the anchors. Batch sizes start small and double, so few rows pass the top-k threshold."""
        while len(rows):
            batch_size = min(
                int(np.clip(self._seen, *_ROW_BATCH_SIZE_BOUNDS)), len(rows)
            )
            ids, labels, vectors = self._unpack(rows[:batch_size])
            vectors = vectors.astype(self._score_type)
            for anchors, candidates in self._pairings(labels):
                anchor_keys, candidate_keys = (
                    (self._anchor_ids, ids)
                    if self._same_label
                    else (self._labels, labels)
                )
                scores = (
                    self._vectors[anchors].astype(self._score_type)
                    @ vectors[candidates].T
                )
                self._offer(
                    anchors,
                    ids[candidates],
                    scores,
                    anchor_keys[anchors, None] != candidate_keys[candidates],
                )
            rows, self._seen = rows[batch_size:], self._seen + batch_size

    def kept(self) -> pa.Table:
        is_filled = self._scores > self._edges[:, 1:, None]
        anchor_idx, slot_idx, _ = np.nonzero(is_filled)
        return pa.table(
            [
                self._anchor_ids[anchor_idx],
                slot_idx,
                self._scores[is_filled],
                self._ids[is_filled],
            ],
            list(_CANDIDATE_COLUMNS),
        )

    def _unpack(
        self, rows: pa.Table | pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        labels = pc.index_in(rows["label"], self._known_labels).fill_null(-1)
        return (
            rows["id"].to_numpy(),
            labels.to_numpy(),
            matrix(rows["vector"], self._width),
        )

    def _pairings(
        self, labels: np.ndarray
    ) -> Iterator[tuple[slice, slice | np.ndarray]]:
        """Yield anchor slices with the candidates to score. The search for positives only pairs matching labels."""
        groups = [(0, len(self._labels), slice(None))]
        if self._same_label:
            order = np.argsort(labels, kind="stable")
            by_label = np.split(order, run_starts(labels[order])[1:])
            groups = [
                (
                    *np.searchsorted(self._labels, labels[rows[0]] + np.int32([0, 1])),
                    rows,
                )
                for rows in by_label
            ]
        for group_start, group_stop, candidates in groups:
            for start in range(group_start, group_stop, _ANCHOR_BATCH_SIZE):
                yield slice(
                    start, min(start + _ANCHOR_BATCH_SIZE, group_stop)
                ), candidates

    def _offer(
        self,
        anchors: slice,
        ids: np.ndarray,
        scores: np.ndarray,
        is_eligible: np.ndarray,
    ) -> None:
        edges, (_, n_slots, keep) = self._edges[anchors], self._scores.shape
        top_scores = self._scores[anchors].reshape(-1, keep)
        top_ids = self._ids[anchors].reshape(-1, keep)
        is_eligible &= scores > self._scores[anchors, -1, -1:].astype(scores.dtype)
        is_eligible &= scores <= edges[:, :1].astype(scores.dtype)
        anchor_idx, row_idx = np.divmod(np.flatnonzero(is_eligible), len(ids))
        candidate_scores = scores[anchor_idx, row_idx].astype(np.int64)
        slot_idx = anchor_idx * n_slots + (
            candidate_scores[:, None] <= edges[anchor_idx, 1:]
        ).sum(axis=1)

        above_threshold = candidate_scores > top_scores[slot_idx, -1]
        updated_slots = np.unique(slot_idx[above_threshold])
        slot_idx = np.concatenate(
            [np.repeat(updated_slots, keep), slot_idx[above_threshold]]
        )
        candidate_scores = np.concatenate(
            [top_scores[updated_slots].ravel(), candidate_scores[above_threshold]]
        )
        candidate_ids = np.concatenate(
            [top_ids[updated_slots].ravel(), ids[row_idx[above_threshold]]]
        )
        order = np.lexsort((-candidate_scores, slot_idx))
        top_idx = order[run_starts(slot_idx[order])[:, None] + np.arange(keep)]
        top_scores[updated_slots], top_ids[updated_slots] = (
            candidate_scores[top_idx],
            candidate_ids[top_idx],
        )
