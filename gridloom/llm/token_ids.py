"""Encode texts as token ids using a `tokenizers` definition.

A byte-level BPE never merges across the whitespace before a word, or from a letter to a punctuation mark. With such
a tokenizer, texts are split at those boundaries, and each distinct word is encoded once per task, with many words
packed into each line. Any other tokenizer encodes the texts unsplit. Splitting does not change the ids.
"""

import json
import os
import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gridloom.llm.texts import iter_text_chunks, offsets
from gridloom.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_BATCH_BYTES = 256 << 10
_WORDS_PER_LINE = 64
_MAX_CACHE_BYTES = 8 << 20
_SPACES, _MARKS = b" \t\n\r", b".,;:!?"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def load_tokenizer_definition(spark: SparkSession, path: str | None = None) -> str:
    """Read a definition from a local file or Spark-readable URL. Defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if "://" in path:
        return spark.read.text(path, wholetext=True).first().value
    with open(path, encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Tokenizer wrapper for use within a Spark task. It does not add special tokens, truncate or pad."""

    def __init__(self, definition: str):
        # Spark already runs one task per core, so keep the library from also starting one thread per core.
        os.environ.setdefault("RAYON_NUM_THREADS", "2")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._cuts_words = _is_plain_byte_bpe(json.loads(definition))
        self._is_space = _byte_mask(_SPACES)
        self._is_letter = _byte_mask(string.ascii_letters.encode())
        self._is_mark = _byte_mask(_MARKS) & ~_byte_mask(b"".join(added_tokens))
        self._starts_word = ~_byte_mask(
            [
                *range(ord(" ") + 1),
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token[0] for token in added_tokens),
            ]
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the `len(texts) + 1` offsets that delimit each text's ids."""
        if not self._cuts_words:
            ids_per_text = self._encode_each(texts)
            return ids_per_text.flatten().to_numpy(), ids_per_text.offsets.to_numpy()
        data, text_offsets = _get_bytes_and_offsets(texts)
        word_offsets = self._cuts(data, text_offsets)
        dict_array = pc.dictionary_encode(
            pa.concat_arrays([self._known, _strings_from_offsets(data, word_offsets)])
        )
        ids = pa.concat_arrays(
            [
                self._known_ids,
                self._encode_words(dict_array.dictionary[len(self._known) :]),
            ]
        )
        ids_per_word = ids.take(dict_array.indices[len(self._known) :])
        n_cached = np.searchsorted(
            _get_bytes_and_offsets(dict_array.dictionary)[1][1:], _MAX_CACHE_BYTES
        )
        self._known, self._known_ids = dict_array.dictionary[:n_cached], ids[:n_cached]
        return (
            ids_per_word.flatten().to_numpy(),
            ids_per_word.offsets.to_numpy()[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        space_idx = np.flatnonzero(self._is_space[data[:-1]])
        punct_idx = np.flatnonzero(self._is_mark[data])
        is_boundary[space_idx] = self._starts_word[data[space_idx + 1]]
        # Ignore the lookahead at a text's last byte, since the following byte belongs to the next text.
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[punct_idx] = self._is_letter[data[punct_idx - 1]]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, packing space-prefixed ones into shared lines and recovering boundaries from token lengths."""
        data, word_offsets = _get_bytes_and_offsets(words)
        first_byte, second_byte = (
            data.take(word_offsets[:-1] + i, mode="clip") for i in (0, 1)
        )
        continues_line = np.append(
            self._is_space[first_byte]
            & self._starts_word[second_byte]
            & (np.diff(word_offsets) > 1),
            False,
        )
        continues_line[::_WORDS_PER_LINE] = False
        ids = self._encode_each(
            _strings_from_offsets(data, word_offsets[~continues_line])
        ).flatten()
        token_offsets = offsets(self._token_bytes[ids.to_numpy()])
        if token_offsets[-1] != len(data):
            return self._encode_each(words)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_offsets, word_offsets), ids
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        id_batches = []
        for batch in iter_text_chunks(texts, _BATCH_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], self._known_ids.type)
            )
        return pa.concat_arrays([self._known_ids[:0], *id_batches])


def _is_plain_byte_bpe(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    splits_at_spaces = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    extra_options = (
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        model.get("dropout"),
        model.get("unk_token"),
    )
    spans_spaces = any(
        token["lstrip"]
        or token["rstrip"]
        or token["content"].split() != [token["content"]]
        for token in added_tokens
    )
    return splits_at_spaces and not any(extra_options) and not spans_spaces


def _byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string())
    _, byte_offsets, data = texts.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]],
        byte_offsets - byte_offsets[0],
    )


def _strings_from_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(byte_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
    )
