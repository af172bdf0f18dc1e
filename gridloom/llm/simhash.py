"""Near-duplicate detection using SimHash fingerprints and a grid index over their bit counts.

A fingerprint is split into 32 two-bit segments, and each segment's popcount is one coordinate of a point. Flipping a
bit moves the point by one step, so the Manhattan distance between two points never exceeds the Hamming distance
between their fingerprints. A range join over the grid therefore finds every close pair, and the candidates are then
verified by Hamming distance.

Points are shuffled by coarse cells over half the axes. Within a task, the other axes form finer cells. This keeps the
shuffle rows per point independent of corpus size and avoids an all-pairs comparison within a dense coarse cell.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NullType
from xxhash import xxh64_intdigest

from gridloom.errors import InputError
from gridloom.functions.columns import named
from gridloom.llm.components import connected_components
from gridloom.llm.texts import (
    list_array,
    map_texts,
    offsets,
    concat_ranges,
    run_starts,
    slice_by_size,
    words,
)
from gridloom.operators.skew import salted_join, spread
from gridloom.tasks import register_pickle_by_value
from gridloom.workspace import materialize

register_pickle_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_SHINGLE_BATCH_SIZE = 8192
_NUM_AXES = 32
_POINT_BATCH_SIZE = 1024
_BLOCK_POINTS = 1 << 15
_PAIR_BATCH_SIZE = 1 << 19


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash by bitwise majority vote over the XXH64 hashes of a text's shingles. Ties give 0.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A text with fewer than `shingle_words`
    words forms a single shingle. A null text, or one with no words, has fingerprint 0.
    """
    return map_texts(
        text,
        "long",
        lambda: partial(_compute_fingerprints, shingle_words=shingle_words),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and are deduplicated before the
    search. Rows that share an id are versions of one document and belong to the same group. A row with a null id adds
    no edges, and gets a group only if a row with an id has the same fingerprint. Ids must be integers, so hash other
    types with `xxhash64`. Other columns are ignored, and empty input returns no rows.
    """
    if not isinstance(docs.schema["doc_id"].dataType, IntegralType | NullType):
        raise InputError("doc_id must be an integer")
    fingerprints = materialize(
        docs.select(
            *named(
                doc_id="bigint(doc_id)",
                fingerprint=fingerprint(F.col("text"), shingle_words),
            )
        )
    )
    points = materialize(
        fingerprints.where("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    edges = find_similar_fingerprints(points, max_distance)
    components = connected_components(
        edges.unionByName(_link_document_versions(fingerprints, points))
    )
    labels = materialize(
        points.join(components, "node", "left").selectExpr(
            "fingerprint", "coalesce(component, node) AS component_id"
        )
    )
    return salted_join(
        fingerprints, labels, ["fingerprint"], ["doc_id"], "left"
    ).select(*fingerprints.columns, "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one full row per near-duplicate group, preferring the smallest id and then the longest text.

    Rows with a null id cannot be distinguished, so all are kept. Texts are shuffled only if their id is duplicated
    or there are too many dropped ids to broadcast.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance).where(
        "doc_id IS NOT NULL"
    )
    id_stats = groups.groupBy("doc_id").agg(
        *named(loses="max(doc_id != component_id)", versions="count(*)")
    )
    flagged_ids = materialize(id_stats.where("loses OR versions > 1"))
    keyed_df = docs.select(*named(doc_id="bigint(doc_id)", row=F.struct("*")))
    unflagged_df = salted_join(
        keyed_df, flagged_ids.select("doc_id"), ["doc_id"], ["row.text"], "left_anti"
    ).select("row.*")
    multi_version_ids = flagged_ids.where("NOT loses").select("doc_id")
    if multi_version_ids.isEmpty():
        return unflagged_df
    window = Window.partitionBy("doc_id").orderBy(
        F.desc(F.octet_length("row.text")), "row.text"
    )
    versions = salted_join(
        keyed_df, multi_version_ids, ["doc_id"], ["row.text"], "left_semi"
    )
    return unflagged_df.union(
        versions.withColumn("place", F.row_number().over(window))
        .where("place = 1")
        .select("row.*")
    )


def find_similar_fingerprints(
    points: DataFrame, max_distance: int = MAX_DISTANCE, grids: int = 2
) -> DataFrame:
    """Return all similar pairs as `node`, `partners` adjacency lists, given a `node` per distinct `fingerprint`.

    The axes are divided among `grids` grids, and a close pair is within `max_distance // grids` steps in at least one.
    Each point probes the cells within half that radius and is indexed in those within the other half, so the pair
    shares a cell. Fewer grids mean more cells per point and fewer false candidates, but the same edges.
    Skewed cells are split into blocks. A task buffers one block at a time and streams the probes against it.
    """
    if max_distance < 0 or grids < 1 or _NUM_AXES % grids:
        raise InputError(
            f"the distance cannot be negative, and the number of grids must divide {_NUM_AXES}"
        )
    radius = max_distance // grids
    points = spread(points.select("node", "fingerprint"), "fingerprint")
    # From the point with the higher popcount, at least half the steps to the other are negative,
    # so probes only need the negative direction.
    probe_df = _explode_to_cells(points, grids, radius - radius // 2, directions=(-1,))
    build_df = materialize(
        _explode_to_cells(points, grids, radius // 2, directions=(-1, 1))
    )

    skewed_cells = materialize(
        build_df.groupBy("cell")
        .agg(*named(blocks=f"int(ceil(count(*) / {_BLOCK_POINTS}))"))
        .where("blocks > 1")
    )
    build_df, probe_df = (
        salted_join(df, skewed_cells, ["cell"], ["fingerprint"], "left")
        for df in (build_df, probe_df)
    )
    point_cols = ("node", "fingerprint", "cell")
    n_blocks_sql = "coalesce(blocks, 1)"
    return (
        build_df.selectExpr(
            *point_cols,
            f"pmod(hash(fingerprint), {n_blocks_sql}) AS block",
            "false AS is_probe",
        )
        .union(
            probe_df.selectExpr(
                *point_cols, f"explode(sequence(0, {n_blocks_sql} - 1))", "true"
            )
        )
        .repartition("cell", "block")
        .sortWithinPartitions("cell", "block", "is_probe")
        .mapInArrow(
            partial(_verify_candidate_pairs, max_distance=max_distance, grids=grids),
            "node long, partners array<long>",
        )
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int, grids: int
) -> Iterator[pa.RecordBatch]:
    """Verify pairs that share a block and a fine cell. The last block's build rows carry over to the next batch."""
    carryover = []
    for batch in batches:
        table = pa.Table.from_batches([*carryover, batch])
        node, bits, cell, block, is_probe = (
            column.to_numpy() for column in table.columns
        )
        group_ids = np.cumsum(
            (np.diff(cell, prepend=0) != 0) | (np.diff(block, prepend=0) != 0)
        )
        carryover = table.filter(~is_probe & (group_ids == group_ids[-1])).to_batches()

        bits = bits.view(np.uint64)
        in_low_half = 2 * (cell.view(np.uint64) >> (64 // grids)) < grids
        other_half = np.where(in_low_half, bits >> 32, bits & 0xFFFF_FFFF)
        for probe_idx, build_idx in _iter_candidate_pairs(
            other_half, group_ids, is_probe, max_distance
        ):
            distance = np.bitwise_count(bits[probe_idx] ^ bits[build_idx])
            matches = np.flatnonzero((0 < distance) & (distance <= max_distance))
            starts = run_starts(probe_idx[matches])
            neighbors = list_array(
                pa.array(node[build_idx[matches]]), np.diff(starts, append=len(matches))
            )
            yield pa.record_batch(
                {"node": node[probe_idx[matches[starts]]], "partners": neighbors}
            )


def _iter_candidate_pairs(
    half_bits: np.ndarray,
    group_ids: np.ndarray,
    is_probe: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield probe and build indices of same-group pairs within `max_distance // 2` in either of two 8-axis grids."""
    build_rows = np.flatnonzero(~is_probe)
    probe_rows = np.flatnonzero(is_probe & np.isin(group_ids, group_ids[build_rows]))

    def sort_by_join_key(
        rows: np.ndarray, grid: int, steps: int
    ) -> tuple[np.ndarray, np.ndarray]:
        point_idx, cell = _neighbor_cells(
            half_bits[rows], grid, 4, steps, directions=(-1, 1)
        )
        join_keys = group_ids[rows[point_idx]] << 18 | cell.view(np.int64)
        order = np.argsort(join_keys)
        return rows[point_idx[order]], join_keys[order]

    for grid in range(2):
        (build_idx, build_keys), (probe_idx, probe_keys) = sort_by_join_key(
            build_rows, grid, 0
        ), sort_by_join_key(probe_rows, grid, max_distance // 2)
        starts = np.searchsorted(build_keys, probe_keys)
        counts = np.searchsorted(build_keys, probe_keys, "right") - starts
        for chunk in slice_by_size(np.arange(len(counts)), counts, _PAIR_BATCH_SIZE):
            yield np.repeat(probe_idx[chunk], counts[chunk]), build_idx[
                concat_ranges(starts[chunk], counts[chunk])
            ]


def _link_document_versions(fingerprints: DataFrame, points: DataFrame) -> DataFrame:
    """Return edges connecting each id that has multiple fingerprints to the nodes of those fingerprints."""
    multi_fingerprint_ids = (
        fingerprints.groupBy("doc_id")
        .agg(*named(varies="min(fingerprint) < max(fingerprint)"))
        .where("varies")
    )
    versions = fingerprints.join(multi_fingerprint_ids, "doc_id", "left_semi").join(
        points, "fingerprint"
    )
    return versions.selectExpr("node", "array(doc_id) AS partners")


def _explode_to_cells(
    points: DataFrame, grids: int, steps: int, directions: tuple[int, ...]
) -> DataFrame:
    """Explode each point to one row per cell within `steps` unit steps of its own cell, in every grid."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _POINT_BATCH_SIZE):
                chunk = batch.slice(start, _POINT_BATCH_SIZE)
                for grid in range(grids):
                    point_idx, cell = _neighbor_cells(
                        chunk["fingerprint"].to_numpy().view(np.uint64),
                        grid,
                        grids,
                        steps,
                        directions,
                    )
                    yield chunk.take(point_idx).append_column(
                        "cell", pa.array(cell.view(np.int64))
                    )

    return points.mapInArrow(explode_batches, "node long, fingerprint long, cell long")


def _neighbor_cells(
    bits: np.ndarray, grid: int, grids: int, steps: int, directions: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return point indices and nearby cell ids. An id packs two bits per coordinate, below the grid index."""
    n_axes = _NUM_AXES // grids
    popcounts = bits - ((bits >> 1) & 0x5555_5555_5555_5555)
    cell = ((popcounts >> (2 * n_axes * grid)) & (4**n_axes - 1)) | (grid * 4**n_axes)
    point_idx = np.arange(len(bits))
    steps_left = np.full(len(bits), steps)
    for axis in range(n_axes):
        coord = ((cell >> (2 * axis)) & 3).astype(np.int64)
        neighbors = [(point_idx, cell, steps_left)]
        for delta in (
            direction * length
            for direction in directions
            for length in range(1, min(steps, 2) + 1)
        ):
            valid = (
                (steps_left >= abs(delta)) & (0 <= coord + delta) & (coord + delta <= 2)
            )
            neighbors.append(
                (
                    point_idx[valid],
                    cell[valid] + (delta * 4**axis) % 2**64,
                    steps_left[valid] - abs(delta),
                )
            )
        point_idx, cell, steps_left = map(np.concatenate, zip(*neighbors, strict=True))
    return point_idx, cell


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    tokens = words(pc.ascii_lower(texts))
    joined = pc.binary_join(
        list_array(tokens.values.cast("binary"), [len(tokens.owner)]), b" "
    )[0].as_py()
    word_starts = offsets(pc.binary_length(tokens.values).to_numpy() + 1)
    n_words = np.bincount(tokens.owner, minlength=len(texts))
    width = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    shingle_starts = concat_ranges(offsets(n_words)[:-1], n_shingles)

    votes = np.zeros((len(texts), 64), np.int64)
    for start in range(0, len(shingle_starts), _SHINGLE_BATCH_SIZE):
        word_idx = shingle_starts[start : start + _SHINGLE_BATCH_SIZE]
        text_idx = tokens.owner[word_idx]
        bounds = zip(
            word_starts[word_idx].tolist(),
            (word_starts[word_idx + width[text_idx]] - 1).tolist(),
            strict=True,
        )
        hashes = np.array(
            [xxh64_intdigest(joined[begin:end], _SEED) for begin, end in bounds], "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        runs = run_starts(text_idx)
        # Pack four 16-bit counters into each machine word, so the sum needs a quarter of the additions.
        votes[text_idx[runs]] += np.add.reduceat(
            bits.astype(np.uint16).view(np.uint64), runs
        ).view(np.uint16)
    return pa.array(
        np.packbits(2 * votes > n_shingles[:, None], bitorder="little").view("<i8")
    )
