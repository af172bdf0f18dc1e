"""SentencePiece encoding and decoding backed by the `tokenizers` library.

The model file is parsed and its normaliser, space marker, scores and byte fallback are rebuilt as a tokenizer.
Each task encodes the distinct words of a chunk as one multithreaded batch, and the result for each full text is
verified against the SentencePiece library.
"""

import os
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Regex, Tokenizer, models, normalizers

from gridloom.errors import InputError
from gridloom.llm.texts import (
    Kernel,
    iter_text_chunks,
    list_array,
    map_texts,
    offsets,
    slice_by_size,
    struct_array,
)
from gridloom.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_CHUNK_BYTES = 8 << 20
_WORDS_PER_LINE = 64
_BATCH_BYTES = 128 << 10
_TOKEN_BATCH_SIZE = 1 << 18
# This byte never appears in valid UTF-8.
_SEPARATOR_BYTE = 0xFF
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


class PieceModel:
    """A unigram or BPE SentencePiece model. It is serialised with tasks, so executors need no access to its file."""

    def __init__(self, content: bytes):
        self.content = content
        self._proto = ModelProto.FromString(content)

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "PieceModel":
        """Load a model from a local path or Spark-readable URL. Defaults to `DEFAULT_MODEL` in `$TOKENIZER_DIR`."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        if "://" in path:
            return cls(
                bytes(spark.read.format("binaryFile").load(path).first().content)
            )
        with open(path, "rb") as file:
            return cls(file.read())

    def tokenizer(self) -> Tokenizer:
        """Convert the model to a `Tokenizer`, which treats control pieces such as `<s>` as ordinary text."""
        spec = self._proto.normalizer_spec
        steps = (
            [normalizers.Precompiled(spec.precompiled_charsmap)]
            if spec.precompiled_charsmap
            else []
        )
        if spec.remove_extra_whitespaces:
            steps.append(normalizers.Replace(Regex(r"\A +| (?= |\z)"), ""))
        if spec.add_dummy_prefix:
            steps.append(
                normalizers.Prepend(_SPACE_MARKER if spec.escape_whitespaces else " ")
            )
        if spec.escape_whitespaces:
            steps.append(normalizers.Replace(" ", _SPACE_MARKER))
        tokenizer = Tokenizer(self._segmenter())
        tokenizer.normalizer = normalizers.Sequence(steps)
        return tokenizer

    def encode(self, text: Column, verify: bool = True, threads: int = 2) -> Column:
        """Encode the full text into a struct of `token_ids`, `parity` with SentencePiece, and `round_trip`.

        If the parity check fails, SentencePiece's ids are returned, so the ids are correct either way. `round_trip` is
        true if they `decode` to the input. With `verify=False`, both flags are null and encoding takes a third of the
        time. Null or empty text has no tokens. `threads` sets a Python worker's thread pool size when it first encodes.
        Rows are encoded independently, so duplicate rows get the same ids and empty input returns no rows.
        """
        make_encoder = partial(
            _Encoder, self.tokenizer().to_str(), self._words_stand_alone(), threads
        )
        model_bytes = self.content
        decode = self._decoder()

        def make_kernel() -> Kernel:
            encode = make_encoder()
            reference = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
            build_result = (
                partial(_build_verified_result, reference, decode)
                if verify
                else _build_unverified_result
            )
            return lambda texts: build_result(texts, encode(texts))

        return map_texts(
            text,
            "token_ids array<int>, parity boolean, round_trip boolean",
            make_kernel,
            _CHUNK_BYTES,
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode an array of token ids to text. A null array decodes to an empty string.

        Control pieces are dropped, and null or out-of-vocabulary ids decode as the unknown piece. Each invalid UTF-8
        byte becomes the replacement character. The marker `▁` always decodes to a space, so text that
        contains it does not round-trip.
        """
        return F.arrow_udf(self._decoder(), "string")(
            F.coalesce(token_ids, F.array()).cast("array<int>")
        )

    def _decoder(self) -> Kernel:
        surfaces = pa.array(
            [self._surface(piece) for piece in self._proto.pieces], pa.binary()
        )
        decode = partial(
            _decode,
            surfaces,
            self._unknown_id(),
            self._proto.normalizer_spec.add_dummy_prefix,
        )

        def decode_in_batches(lists: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                list(
                    map(
                        decode,
                        slice_by_size(
                            lists, lists.value_lengths().to_numpy(), _TOKEN_BATCH_SIZE
                        ),
                    )
                )
            )

        return decode_in_batches

    def _segmenter(self) -> models.Model:
        trainer = self._proto.trainer_spec
        pieces = self._proto.pieces
        if trainer.model_type == TrainerSpec.UNIGRAM:
            vocab = [(piece.piece, piece.score) for piece in pieces]
            return models.Unigram(vocab, self._unknown_id(), trainer.byte_fallback)
        if trainer.model_type != TrainerSpec.BPE:
            raise InputError("only unigram and BPE models are supported")
        # BPE applies the highest-scoring merge first. Ties go to the leftmost pair, which has the longest left piece.
        scores = {
            piece.piece: piece.score for piece in pieces if piece.type == piece.NORMAL
        }
        splits = [
            (piece[:index], piece[index:])
            for piece in scores
            for index in range(1, len(piece))
        ]
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        return models.BPE(
            {piece.piece: token_id for token_id, piece in enumerate(pieces)},
            sorted(merges, key=lambda pair: (-scores["".join(pair)], -len(pair[0]))),
            unk_token=pieces[self._unknown_id()].piece,
            fuse_unk=True,
            byte_fallback=trainer.byte_fallback,
        )

    def _unknown_id(self) -> int:
        return next(
            token_id
            for token_id, piece in enumerate(self._proto.pieces)
            if piece.type == piece.UNKNOWN
        )

    def _words_stand_alone(self) -> bool:
        """Return whether every word encodes the same way in isolation as after a space in any text."""
        spec = self._proto.normalizer_spec
        pieces = [piece.piece for piece in self._proto.pieces]
        has_multiword_pieces = any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
        )
        marks_word_starts = (
            spec.add_dummy_prefix
            and spec.escape_whitespaces
            and _SPACE_MARKER in pieces
        )
        return marks_word_starts and not (
            spec.precompiled_charsmap or has_multiword_pieces
        )

    def _surface(self, piece: ModelProto.SentencePiece) -> bytes:
        if piece.type == piece.BYTE:
            return bytes([int(piece.piece.strip("<>"), 16)])
        if piece.type == piece.UNKNOWN:
            return self._proto.trainer_spec.unk_surface.encode()
        return b"" if piece.type == piece.CONTROL else piece.piece.encode()


class _Encoder:
    """A per-task encoder that is reused across chunks of texts."""

    def __init__(self, tokenizer_json: str, by_word: bool, threads: int):
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.by_word = by_word
        pieces = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.opens_word = np.array(
            [piece.startswith(_SPACE_MARKER) for piece in pieces]
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return self._encode_by_word(texts) if self.by_word else self._encode(texts)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        """Encode each distinct word once. Words that get exactly one marker are joined into lines for a 2x speedup."""
        word_offsets, word_indices, distinct_words = _split_words(texts)
        is_irregular = pc.match_substring_regex(
            distinct_words, f"^$|[ {_SPACE_MARKER}]"
        )
        regular_words = distinct_words.filter(pc.invert(is_irregular))
        lines = pc.binary_join(
            list_array(
                regular_words,
                np.bincount(np.arange(len(regular_words)) // _WORDS_PER_LINE),
            ),
            " ",
        )
        ids = self._encode(lines).flatten()
        sizes = np.diff(
            np.flatnonzero(self.opens_word[ids.to_numpy()]), append=len(ids)
        )
        encoded = pa.concat_arrays(
            [list_array(ids, sizes), self._encode(distinct_words.filter(is_irregular))]
        )
        word_tokens = encoded.take(
            np.argsort(pc.sort_indices(is_irregular).to_numpy())
        ).take(word_indices)
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(word_offsets), word_tokens.values
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for batch in iter_text_chunks(texts, _BATCH_BYTES):
            encodings = self.tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            encoded.append(
                pa.array([encoding.ids for encoding in encodings], encoded[0].type)
            )
        return pa.concat_arrays(encoded)


def _build_verified_result(
    original: sentencepiece.SentencePieceProcessor,
    decode: Kernel,
    texts: pa.Array,
    token_ids: pa.ListArray,
) -> pa.Array:
    encoded = np.split(
        token_ids.flatten().to_numpy(), token_ids.offsets.to_numpy()[1:-1]
    )
    parity = []
    for row, text in enumerate(texts):
        expected = original.encode(text.as_py(), return_type="numpy")
        parity.append(np.array_equal(encoded[row], expected))
        encoded[row] = encoded[row] if parity[row] else expected
    if not all(parity):
        token_ids = list_array(
            pa.array(np.concatenate(encoded), pa.int32()), [len(ids) for ids in encoded]
        )
    return struct_array(
        token_ids=token_ids,
        parity=parity,
        round_trip=pc.equal(decode(token_ids), texts),
    )


def _build_unverified_result(texts: pa.Array, token_ids: pa.ListArray) -> pa.Array:
    nulls = pa.nulls(len(texts), pa.bool_())
    return struct_array(token_ids=token_ids, parity=nulls, round_trip=nulls)


def _split_words(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Split texts into words and return the per-text offsets, dictionary indices and distinct words.

    Texts are split at each interior space not preceded by a space or marker. The dummy prefix restores that space.
    """
    byte_offsets = offsets(pc.binary_length(texts).to_numpy()).astype(np.int32)
    data = np.frombuffer(
        bytearray().join([*texts.cast("binary").to_pylist(), b" "]), np.uint8
    )
    is_separator = data == ord(" ")
    is_separator[1:] &= (data[:-1] != ord(" ")) & (
        data[:-1] != _SPACE_MARKER.encode()[-1]
    )
    is_separator[byte_offsets] = is_separator[byte_offsets - 1] = False
    data |= is_separator * np.uint8(_SEPARATOR_BYTE)
    delimited = pa.Array.from_buffers(
        pa.binary(), len(texts), [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    )
    word_lists = pc.split_pattern(delimited, bytes([_SEPARATOR_BYTE]))
    dict_encoded = word_lists.flatten().dictionary_encode()
    return (
        word_lists.offsets,
        dict_encoded.indices,
        dict_encoded.dictionary.cast("string"),
    )


def _decode(
    surfaces: pa.Array, unknown_id: int, dummy_prefix: bool, lists: pa.ListArray
) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    pieces = surfaces.take(
        np.where((0 <= ids) & (ids < len(surfaces)), ids, unknown_id)
    )
    joined = pc.binary_join(list_array(pieces, lists.value_lengths()), b"").to_pylist()
    prefix = _SPACE_MARKER if dummy_prefix else ""
    return pa.array(
        [
            _decode_utf8(raw).removeprefix(prefix).replace(_SPACE_MARKER, " ")
            for raw in joined
        ],
        pa.string(),
    )


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
