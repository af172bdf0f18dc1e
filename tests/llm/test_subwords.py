"""Test the converted tokenizer for parity with SentencePiece and for encode/decode round trips."""

import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

from gridloom.errors import InputError
from gridloom.llm.subwords import PieceModel
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, documents, prose
from tests.support import make_df

Piece = ModelProto.SentencePiece


def random_texts(count: int) -> list[str]:
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        " " * 17,
        "\n",
        "\t",
        "the",
        "ab",
        "c",
        "Ünï",
        "ぁ",
        "𓀀",
        "12",
        ".",
        "\x00",
    ]
    return ["".join(rng.choices(fragments, k=size % 40)) for size in range(count)]


def build_toy_model(
    model_type: int,
    byte_fallback: bool = True,
    extra: tuple[str, ...] = (),
    **normalizer_spec,
) -> bytes:
    """Build a serialized SentencePiece model with a small vocabulary and random scores."""
    rng = random.Random(1)
    trainer_spec = {"model_type": model_type, "byte_fallback": byte_fallback}
    proto = ModelProto(trainer_spec=trainer_spec, normalizer_spec=normalizer_spec)
    proto.pieces.extend(
        [
            Piece(piece="<unk>", type=Piece.UNKNOWN),
            Piece(piece="<s>", type=Piece.CONTROL),
        ]
    )
    proto.pieces.extend(
        Piece(piece=f"<0x{byte:02X}>", type=Piece.BYTE)
        for byte in range(256 * byte_fallback)
    )
    for piece in (
        *"▁abcthe",
        "ab",
        "bc",
        "abc",
        "▁a",
        "▁ab",
        "th",
        "he",
        "▁the",
        *extra,
    ):
        proto.pieces.append(Piece(piece=piece, score=-2 - 5 * rng.random()))
    return proto.SerializeToString()


def get_precompiled_charsmap(rule: str) -> bytes:
    spec = sentencepiece.SentencePieceNormalizer(
        rule_name=rule
    ).serialized_normalizer_spec()
    return NormalizerSpec.FromString(spec).precompiled_charsmap


def encode_and_decode(spark, model: PieceModel, texts: list, verify: bool) -> list:
    tokens_df = documents(spark, texts).select(
        "doc_id", model.encode(F.col("text"), verify).alias("tokens")
    )
    return collect_sorted(
        tokens_df.select(
            "doc_id",
            "tokens.*",
            model.decode(F.col("tokens.token_ids")).alias("decoded"),
        )
    )


@pytest.fixture(scope="module")
def published(spark) -> PieceModel:
    return PieceModel.load(spark)


def test_pretrained_model_matches_sentencepiece_and_round_trips(spark, published):
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(400),
        prose(0, 100_000),
        "<s> </s> <unk> <0x41>",
        "a▁ b ▁▁ c",
    ]
    rows = encode_and_decode(spark, published, texts, verify=False)
    reference = sentencepiece.SentencePieceProcessor(model_proto=published.content)
    assert [row.token_ids for row in rows] == reference.encode(
        [text or "" for text in texts]
    )
    assert [row.decoded for row in rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert {row.parity for row in rows} == {None}


@pytest.mark.parametrize(
    "content",
    [
        build_toy_model(TrainerSpec.UNIGRAM, remove_extra_whitespaces=False),
        build_toy_model(TrainerSpec.UNIGRAM, byte_fallback=False),
        build_toy_model(TrainerSpec.UNIGRAM, extra=("c▁a",)),
        build_toy_model(TrainerSpec.BPE, add_dummy_prefix=False),
        build_toy_model(
            TrainerSpec.UNIGRAM,
            precompiled_charsmap=get_precompiled_charsmap("nmt_nfkc_cf"),
        ),
    ],
    ids=[
        "unigram",
        "unknown_pieces",
        "pieces_across_words",
        "bpe_without_prefix",
        "case_folding",
    ],
)
def test_model_variants_match_sentencepiece(spark, content):
    texts = random_texts(300)
    reference = sentencepiece.SentencePieceProcessor(model_proto=content)
    rows = encode_and_decode(spark, PieceModel(content), texts, verify=True)
    assert [text for text, row in zip(texts, rows) if not row.parity] == []
    assert [row.decoded for row in rows] == [
        reference.decode(ids) for ids in reference.encode(texts)
    ]
    assert [row.round_trip for row in rows] == [
        row.decoded == text for row, text in zip(rows, texts)
    ]


def test_parity_mismatch_returns_sentencepiece_ids(spark):
    content = build_toy_model(TrainerSpec.UNIGRAM)
    (row,) = encode_and_decode(spark, PieceModel(content), ["ab<s>"], verify=True)
    assert row.parity is False
    assert row.token_ids == sentencepiece.SentencePieceProcessor(
        model_proto=content
    ).encode("ab<s>")


def test_decode_handles_null_special_and_invalid_ids(spark, published):
    truncated_utf8_ids = [3 + 0xE2, 3 + 0x96]
    id_lists = [None, [], [1, 2], [0, None, -1, 10**6], truncated_utf8_ids]
    df = make_df(
        spark,
        "doc_id int, ids array<int>",
        [{"doc_id": n, "ids": ids} for n, ids in enumerate(id_lists)],
    )
    decoded = collect_sorted(df.withColumn("text", published.decode(F.col("ids"))))
    assert [row.text for row in decoded] == ["", "", "", " ⁇ " * 4, "�" * 2]


def test_loads_model_from_url_and_rejects_unsupported_type(spark, tmp_path):
    (tmp_path / "words.model").write_bytes(build_toy_model(TrainerSpec.WORD))
    with pytest.raises(InputError, match="only unigram and BPE"):
        PieceModel.load(spark, f"file://{tmp_path}/words.model").tokenizer()
