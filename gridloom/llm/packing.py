"""Bin packing of documents into bounded-length training sequences, without splitting any document that fits in one.

A sequence holds at most two pieces longer than a third of its capacity, so these are paired first, each with the
largest piece that fits alongside it. The smaller pieces are then placed using best-fit decreasing.

Pieces of equal length are interchangeable, so both steps run on a length histogram with at most `capacity` entries.
The result is a short list of placement rules, which Spark applies by ranking the pieces within each length. Packing
is therefore global, wastes no space at partition boundaries, and works the same way at any corpus size.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.errors import InputError
from gridloom.functions.columns import named
from gridloom.llm.texts import Kernel, list_array, map_texts, concat_ranges
from gridloom.llm.token_ids import Encoder
from gridloom.operators.skew import with_running_count, salted_join
from gridloom.tasks import register_pickle_by_value
from gridloom.workspace import materialize

register_pickle_by_value(__name__)

DEFAULT_SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
# Token ids are stored as bytes, in a format that data loaders can memory-map.
TOKEN_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 8 << 20


class PlacementRule(NamedTuple):
    """An assignment of `pieces` pieces of the same `length` to consecutive sequences.

    Starting at `first_sequence`, every sequence receives `each` pieces, beginning at `first_offset`.
    """

    length: int
    pieces: int
    first_sequence: int
    each: int
    first_offset: int


class _SequenceRange(NamedTuple):
    """A range of consecutive sequences with the same remaining capacity."""

    gap: int
    first_sequence: int
    sequences: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Returns one row per `doc_id` and zero-based `piece`, with its `start` offset in the document, `length` and `tokens`.

    `tokenizer` is a definition for the `tokenizers` library. Each text is encoded in full and `end_id` is appended, so
    null or empty text yields a single-token piece. Only documents longer than `capacity` are split: the first piece
    holds the remainder, and the rest are full. Duplicate rows and null ids are treated as ordinary documents, other
    columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise InputError("a sequence must hold at least one token")
    pieces = map_texts(
        docs["text"],
        "array<binary>",
        partial(_make_split_kernel, tokenizer, capacity, end_id),
        _CHUNK_BYTES,
    )
    return (
        docs.select("doc_id", pieces.alias("pieces"))
        .selectExpr(
            "doc_id",
            "pieces",
            f"length(pieces[0]) DIV {TOKEN_DTYPE.itemsize} AS remainder",
        )
        .selectExpr(
            "doc_id", "remainder", "posexplode_outer(pieces) AS (piece, tokens)"
        )
        .selectExpr(
            "doc_id",
            "piece",
            f"if(piece = 0, 0, remainder + (piece - 1) * {capacity}L) AS start",
            f"length(tokens) DIV {TOKEN_DTYPE.itemsize} AS length",
            "tokens",
        )
    )


def place(
    pieces: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    order_by: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` within that sequence, replacing any such existing columns.

    Sequence ids and offsets start at 0 and leave no gaps. Every `length` must be between 1 and `capacity`. Rows of
    equal length are ranked by the `order_by` columns, nulls first, and duplicate rows are placed separately. Empty
    input returns no rows.
    """
    input_cols = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in pieces.drop("sequence_id", "offset").columns
    ]
    ranking_cols = named(
        length="bigint(length)",
        turn=F.struct(*order_by),
        copy="monotonically_increasing_id()",
        one="1L",
    )
    staged = materialize(
        pieces.select(F.struct(*input_cols).alias("row"), *ranking_cols)
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(staged.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise InputError(
            f"{length_counts[None]} pieces have a length that is not between 1 and {capacity}"
        )

    ranked = with_running_count(staged, ["length"], ["turn", "copy"], "one")
    return (
        salted_join(
            ranked,
            _build_rule_table(pieces, plan_packing(length_counts, capacity)),
            ["length"],
            spread_by=["count_before"],
        )
        .withColumn("nth", F.expr("count_before - first_rank"))
        .where("nth >= 0 AND nth < pieces")
        .selectExpr(
            "row.*",
            "first_sequence + nth DIV each AS sequence_id",
            "first_offset + nth % each * length AS offset",
        )
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with `tokens`, `length` and `spans` for attention masking."""
    parts_expr = (
        "sort_array(collect_list(struct(offset, length, doc_id, piece, tokens)))"
    )
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(*named(parts=parts_expr, length="sum(length)"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts, X'', (joined, part) -> concat(joined, part.tokens)) AS tokens",
            "length",
            "transform(parts, part -> struct(part.doc_id, part.piece, part.offset, part.length)) AS spans",
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Pack documents into training sequences by chaining `tokenize_and_split`, `place` and `assemble_sequences`."""
    return assemble_sequences(
        place(tokenize_and_split(docs, tokenizer, capacity, end_id), capacity)
    )


def plan_packing(
    length_counts: Mapping[int, int], capacity: int
) -> list[PlacementRule]:
    """Compute placement rules from a length histogram. The plan's size scales with the capacity, not the counts."""
    large_counts = {
        length: count
        for length, count in length_counts.items()
        if 3 * length > capacity
    }
    rules, ranges, n_opened = [], [], 0
    for first_length, second_length, n_sequences in _pair_large_pieces(
        large_counts, capacity
    ):
        rules.append(PlacementRule(first_length, n_sequences, n_opened, 1, 0))
        if second_length:
            rules.append(
                PlacementRule(second_length, n_sequences, n_opened, 1, first_length)
            )
        insort(
            ranges,
            _SequenceRange(
                capacity - first_length - second_length, n_opened, n_sequences
            ),
        )
        n_opened += n_sequences
    # Unopened sequences have the most free space, so best fit only uses them when nothing else fits.
    ranges.append(_SequenceRange(capacity, n_opened, sum(length_counts.values())))
    for length in sorted(length_counts.keys() - large_counts.keys(), reverse=True):
        rules.extend(_best_fit(ranges, length, length_counts[length], capacity))
    return rules


def _pair_large_pieces(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int, int]]:
    """Greedily pair the longest remaining piece with the longest piece that fits alongside it.

    Yields (first length, second length, sequence count). The second length is 0 if no other piece fits.
    """
    remaining = dict(length_counts)
    lengths = sorted(length_counts)
    while lengths:
        longest = lengths[-1]
        n_fitting = bisect_right(
            lengths, capacity - longest, hi=len(lengths) - (remaining[longest] == 1)
        )
        pair = [longest, lengths[n_fitting - 1]] if n_fitting else [longest]
        n_sequences = min(remaining[length] // pair.count(length) for length in pair)
        for length in pair:
            remaining[length] -= n_sequences
            if not remaining[length]:
                del lengths[bisect_left(lengths, length)]
        yield longest, sum(pair) - longest, n_sequences


def _best_fit(
    ranges: list[_SequenceRange], length: int, count: int, capacity: int
) -> Iterator[PlacementRule]:
    """Yield best-fit placement rules for pieces of one length, updating the sorted `ranges` in place.

    Adding a piece only shrinks a sequence's free space, so it remains the best fit until no more pieces fit.
    """
    while count:
        free_space, first_sequence, n_available = ranges.pop(
            bisect_left(ranges, (length,))
        )
        per_sequence = min(free_space // length, count)
        n_filled = min(n_available, count // per_sequence)
        insort(
            ranges,
            _SequenceRange(
                free_space - per_sequence * length, first_sequence, n_filled
            ),
        )
        if n_filled < n_available:
            insort(
                ranges,
                _SequenceRange(
                    free_space, first_sequence + n_filled, n_available - n_filled
                ),
            )
        count -= n_filled * per_sequence
        yield PlacementRule(
            length,
            n_filled * per_sequence,
            first_sequence,
            per_sequence,
            capacity - free_space,
        )


def _build_rule_table(df: DataFrame, rules: list[PlacementRule]) -> DataFrame:
    """Build a DataFrame of the rules, adding `first_rank`: each rule's starting rank among pieces of its length."""
    next_rank, rows = {}, []
    for rule in rules:
        rows.append((*rule, next_rank.get(rule.length, 0)))
        next_rank[rule.length] = rows[-1][-1] + rule.pieces
    names = [*PlacementRule._fields, "first_rank"]
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return df.sparkSession.createDataFrame(pa.table(list(columns), names))


def _make_split_kernel(tokenizer: str, capacity: int, end_id: int) -> Kernel:
    encoder = Encoder(tokenizer)

    def split_batch(texts: pa.Array) -> pa.Array:
        token_ids, bounds = encoder.encode(texts)
        token_ids = np.insert(token_ids, bounds[1:], end_id).astype(TOKEN_DTYPE)
        bounds = bounds + np.arange(len(bounds))
        n_pieces = -(-np.diff(bounds) // capacity)
        piece_ends = np.repeat(bounds[1:], n_pieces) + capacity * concat_ranges(
            1 - n_pieces, n_pieces
        )
        byte_offsets = np.concatenate([[0], piece_ends * TOKEN_DTYPE.itemsize]).astype(
            np.int32
        )
        tokens = pa.Array.from_buffers(
            pa.binary(),
            len(piece_ends),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
        )
        return list_array(tokens, n_pieces)

    return split_batch
