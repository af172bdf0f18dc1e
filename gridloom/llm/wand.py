"""Threshold retrieval with block-max WAND (Ding and Suel, 2011), vectorized across queries.

Blocks are fixed ranges of document ids, aligned across all posting lists. Summing the block maxima of a query's terms
therefore identifies skippable blocks up front (Dimopoulos et al., 2013), and cursors traverse only the live blocks.
The long posting lists of frequent terms are never scanned: they add a precomputed upper bound to each block and are
looked up only for live blocks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gridloom.llm.texts import offsets, concat_ranges, run_starts, slice_by_size
from gridloom.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_BLOCK_SIZE = 8
_BLOCKS_PER_BATCH = 1 << 17
# A posting list is long if it covers at least this many blocks and at least this fraction of all blocks.
_LONG_BLOCKS, _LONG_SHARE = 64, 0.25
# Maps a block's posting bitmask and a position to the first posting at or after it, or `_BLOCK_SIZE` if there is none.
_NEXT_POSTING = np.array(
    [
        [
            next(
                (pos for pos in range(start, _BLOCK_SIZE) if mask >> pos & 1),
                _BLOCK_SIZE,
            )
            for start in range(_BLOCK_SIZE + 1)
        ]
        for mask in range(1 << _BLOCK_SIZE)
    ]
)

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class PostingLists(NamedTuple):
    """An inverted index with one row per (term, block), sorted in that order. Term `t` starts at `first_row[t]`.

    `head_start` holds, for each block, the maximum score that long posting lists contribute to any of its documents.
    """

    first_row: np.ndarray
    is_long: np.ndarray
    head_start: np.ndarray
    key: np.ndarray
    block: np.ndarray
    block_max: np.ndarray
    present: np.ndarray
    impacts: np.ndarray

    @classmethod
    def build(
        cls, term_ids: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> "PostingLists":
        """Build an index from postings with zero-based term and document ids and positive impact scores."""
        n_blocks = doc_ids.max() // _BLOCK_SIZE + 1
        scores = scores.astype(np.float32)
        keys, rows = np.unique(
            term_ids * n_blocks + doc_ids // _BLOCK_SIZE, return_inverse=True
        )
        impacts = np.zeros((len(keys), _BLOCK_SIZE), np.float32)
        impacts[rows, doc_ids % _BLOCK_SIZE] = scores
        n_rows = np.bincount(keys // n_blocks)
        is_long = n_rows >= max(_LONG_BLOCKS, _LONG_SHARE * n_blocks)
        return cls(
            first_row=offsets(n_rows),
            is_long=is_long,
            head_start=np.bincount(
                doc_ids, scores * is_long[term_ids], n_blocks * _BLOCK_SIZE
            )
            .reshape(-1, _BLOCK_SIZE)
            .max(axis=1),
            key=keys,
            block=keys % n_blocks,
            block_max=impacts.max(axis=1).astype(float),
            present=np.packbits(impacts > 0, axis=1, bitorder="little").ravel(),
            impacts=impacts,
        )

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Yield batches of (query id, document id, score) for all pairs that meet a positive score threshold.

        The input must be distinct (query id, term id) pairs, sorted by query id.
        """
        n_blocks = len(self.head_start)
        query_offsets = np.append(run_starts(query_ids), len(query_ids))
        scan_lengths = np.where(self.is_long, 0, np.diff(self.first_row))[term_ids]
        query_costs = np.diff(offsets(scan_lengths)[query_offsets]) + n_blocks
        for batch in slice_by_size(
            range(len(query_costs)), query_costs, _BLOCKS_PER_BATCH
        ):
            starts = query_offsets[batch.start : batch.stop + 1]
            query_idx = np.repeat(np.arange(len(batch)), np.diff(starts))
            term_slice = slice(starts[0], starts[-1])
            cursors = self._live_cursors(
                query_idx, term_ids[term_slice], scan_lengths[term_slice], threshold
            )
            for pair_ids, positions, scores in self._pivot(*cursors, threshold):
                yield query_ids[
                    starts[pair_ids // n_blocks]
                ], pair_ids % n_blocks * _BLOCK_SIZE + positions, scores

    def score(self, term_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Score the given documents against the distinct terms of one query."""
        lookup_keys = term_ids[:, None] * len(self.head_start) + doc_ids // _BLOCK_SIZE
        rows = np.minimum(np.searchsorted(self.key, lookup_keys), len(self.key) - 1)
        return self.impacts[rows, doc_ids % _BLOCK_SIZE].sum(
            axis=0, dtype=float, where=self.key[rows] == lookup_keys
        )

    def _live_cursors(
        self,
        query_idx: np.ndarray,
        term_ids: np.ndarray,
        scan_lengths: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, block) pair ids and index rows for query terms in blocks whose upper bound meets the threshold."""
        n_queries = query_idx[-1] + 1
        n_blocks = len(self.head_start)
        rows = concat_ranges(self.first_row[term_ids], scan_lengths)
        pair_ids = np.repeat(query_idx * n_blocks, scan_lengths) + self.block[rows]
        upper_bounds = (
            np.bincount(pair_ids, self.block_max[rows], n_queries * n_blocks).reshape(
                -1, n_blocks
            )
            + self.head_start
        )
        is_live = (upper_bounds >= threshold).ravel()
        live_idx = np.flatnonzero(is_live[pair_ids])

        is_long = self.is_long[term_ids]
        live_pair_ids = np.flatnonzero(is_live)
        n_long = np.bincount(query_idx[is_long], minlength=n_queries)
        live_queries = live_pair_ids // n_blocks
        long_pair_ids = np.repeat(live_pair_ids, n_long[live_queries])
        lookup_keys = (
            term_ids[is_long][
                concat_ranges(offsets(n_long)[live_queries], n_long[live_queries])
            ]
            * n_blocks
            + long_pair_ids % n_blocks
        )
        long_rows = np.minimum(
            np.searchsorted(self.key, lookup_keys), len(self.key) - 1
        )
        found = self.key[long_rows] == lookup_keys
        return np.append(pair_ids[live_idx], long_pair_ids[found]), np.append(
            rows[live_idx], long_rows[found]
        )

    def _pivot(
        self, pair_ids: np.ndarray, rows: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Run WAND within each (query, block) pair, with one cursor for each of the pair's index `rows`.

        The pivot is the first document where the summed maxima of the cursors at or before it meet the threshold.
        No earlier document can qualify, so only the pivot is scored, and the cursors then advance past it.
        """
        active_pairs, pair_idx = np.unique(pair_ids, return_inverse=True)
        start_positions = np.zeros(len(active_pairs), int)
        while len(pair_idx):
            positions = _NEXT_POSTING[self.present[rows], start_positions[pair_idx]]
            maxima = np.bincount(
                pair_idx * (_BLOCK_SIZE + 1) + positions,
                self.block_max[rows],
                len(active_pairs) * (_BLOCK_SIZE + 1),
            )
            is_candidate = (
                maxima.reshape(-1, _BLOCK_SIZE + 1)[:, :_BLOCK_SIZE].cumsum(axis=1)
                >= threshold
            )
            pivots = is_candidate.argmax(axis=1)
            has_pivot = is_candidate[:, -1]
            pair_idx, rows = (np.cumsum(has_pivot) - 1)[
                pair_idx[has_pivot[pair_idx]]
            ], rows[has_pivot[pair_idx]]
            active_pairs = active_pairs[has_pivot]
            pivots = pivots[has_pivot]
            scores = np.bincount(
                pair_idx, self.impacts[rows, pivots[pair_idx]], len(active_pairs)
            )
            is_hit = scores >= threshold
            yield active_pairs[is_hit], pivots[is_hit], scores[is_hit]
            start_positions = pivots + 1
