"""Tests for sequence packing against direct tokenization and a sequential bin-packing reference."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridloom.errors import InputError
from gridloom.llm import packing
from gridloom.llm.token_ids import Encoder, load_tokenizer_definition
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support import collect_tuples, without_broadcasts

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "The",
    "'s",
    "'",
    "1",
    ".",
    ",",
    "é",
    "漢",
    "\xa0",
    " ",
    "\x85",
    "\x1f",
    "<",
]


@pytest.fixture(scope="module")
def definition(spark) -> str:
    return load_tokenizer_definition(spark)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(spark, request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = load_tokenizer_definition(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_gaps(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted unused capacity per sequence after pairing large pieces and best-fit packing the rest."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    gaps = []
    while large_lengths:
        gap = capacity - large_lengths.pop()
        paired_length = max(
            (length for length in large_lengths if length <= gap), default=0
        )
        if paired_length:
            large_lengths.remove(paired_length)
        gaps.append(gap - paired_length)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit_gap = min((gap for gap in gaps if gap >= length), default=capacity)
        if best_fit_gap < capacity:
            gaps.remove(best_fit_gap)
        gaps.append(best_fit_gap - length)
    return sorted(gaps)


def compute_gaps(placements, capacity: int) -> list[int]:
    """Return the sorted unused capacity per sequence. The (sequence, offset, length) placements must be contiguous."""
    used = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == used[sequence_id]
        used[sequence_id] += length
    assert list(used) == list(range(len(used)))
    return sorted(capacity - total for total in used.values())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_distinct_word_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(["not me ", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, max_examples=400)
@given(
    st.integers(1, 30).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_histogram_plan_matches_sequential_packing(case):
    capacity, lengths = case
    placements = [
        (
            rule.first_sequence + n // rule.each,
            rule.first_offset + n % rule.each * rule.length,
            rule.length,
        )
        for rule in packing.plan_packing(Counter(lengths), capacity)
        for n in range(rule.pieces)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert compute_gaps(placements, capacity) == reference_gaps(lengths, capacity)


def test_plan_for_trillions_of_pieces_has_few_rules_and_little_padding():
    counts = {length: 10**13 // (length + 50) for length in range(1, 1025)}
    rules = packing.plan_packing(counts, 1024)
    n_sequences = max(rule.first_sequence + rule.pieces // rule.each for rule in rules)
    assert len(rules) < 10 * 1024
    assert n_sequences * 1024 < 1.001 * sum(
        length * count for length, count in counts.items()
    )


def test_packing_preserves_all_document_tokens(spark, definition):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(n, n) for n in range(60)),
        *(" a" * count for count in (62, 63, 64, 127, 128)),
    ]
    docs = with_clashing_columns(documents(spark, texts))
    tokenizer = Tokenizer.from_str(definition)
    pieces_by_doc = defaultdict(dict)
    for sequence in packing.pack_documents(docs, definition, capacity=64).collect():
        tokens = np.frombuffer(sequence.tokens, packing.TOKEN_DTYPE).tolist()
        assert len(tokens) == sequence.length <= 64
        for span in sequence.spans:
            pieces_by_doc[span.doc_id][span.piece] = tokens[
                span.offset : span.offset + span.length
            ]
    for doc_id, text in enumerate(texts):
        pieces = [pieces_by_doc[doc_id][n] for n in range(len(pieces_by_doc[doc_id]))]
        assert sum(pieces, []) == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
        assert pieces[0] and all(len(piece) == 64 for piece in pieces[1:])


def test_placement_matches_reference_with_skewed_lengths_and_duplicate_rows(spark):
    pieces_df = spark.range(900).selectExpr(
        "nullif(id % 3 * id, 0) AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 7, pmod(hash(id), 50) + 1) AS length",
    )
    clashing_df = with_clashing_columns(pieces_df).selectExpr(
        "*", "'old' AS offset", "'mine' AS pieces", "'mine' AS one"
    )
    placed_df = packing.place(clashing_df, 50)
    assert placed_df.columns == [
        *clashing_df.drop("offset").columns,
        "sequence_id",
        "offset",
    ]
    expected = reference_gaps(
        [length for (length,) in collect_tuples(pieces_df, "length")], 50
    )
    assert (
        compute_gaps(collect_tuples(placed_df, "sequence_id", "offset", "length"), 50)
        == expected
    )
    with without_broadcasts(spark):
        assert collect_tuples(
            packing.place(clashing_df.repartition(5), 50)
        ) == collect_tuples(placed_df)


def test_empty_input_returns_no_sequences_and_invalid_lengths_raise(spark, definition):
    assert packing.pack_documents(documents(spark, []), definition).isEmpty()
    with pytest.raises(InputError, match="3 pieces"):
        packing.place(
            spark.sql(
                "SELECT 1 AS doc_id, 0 AS piece, explode(array(0, 5, 11, NULL)) AS length"
            ),
            10,
        )
