"""Compression-based text quality classifier.

Text that resembles the good examples compresses better with a Zstandard dictionary trained on them than with
one trained on the bad examples. The bytes saved per input byte are calibrated to a probability.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.columns import named
from gridloom.llm.calibration import Calibration
from gridloom.llm.texts import Kernel, map_texts, sanitize_text
from gridloom.tasks import register_pickle_by_value
from gridloom.workspace import materialize

register_pickle_by_value(__name__)

_DICTIONARY_BYTES = 64 << 10
# Compress in segments; otherwise a long text would mostly back-reference itself instead of the dictionary.
_SEGMENT_BYTES = 1024
# Smooth each score with a prior of this many bytes at the median savings rate. Very short texts do not compress
# and would otherwise be scored as low quality.
_PRIOR_BYTES = 64
_MIN_TRAINING_SEGMENTS = 64
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 4


@dataclass(frozen=True)
class CompressionModel:
    """Per-class dictionaries (at most 64 KB each), the median savings per byte (`typical`) and the calibration."""

    good: bytes
    bad: bytes
    typical: float
    calibration: Calibration


def fit(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    sample_bytes: int = 32 << 20,
) -> CompressionModel:
    """Train on `docs.text` and `labels.quality` (1 for good, 0 for bad), joined on `doc_id`.

    Uses a deterministic random sample of at most `sample_rows` untruncated texts and `sample_bytes` bytes, skipping
    texts larger than 1/16 of `sample_bytes`. Duplicate labels and labels other than 0 or 1 are ignored. The
    calibration is fitted on out-of-fold scores. With no labels, every score is 0.5.
    """
    texts, is_good = _sample_labeled_texts(docs, labels, sample_rows, sample_bytes)
    fold_ids = np.array([zlib.crc32(text) % _NUM_FOLDS for text in texts])
    bytes_saved = np.zeros(len(texts))
    lengths = np.array([len(text) for text in texts])
    for held_out in (fold_ids == fold for fold in range(_NUM_FOLDS)):
        dictionaries = _train_dictionary(texts[is_good & ~held_out]), _train_dictionary(
            texts[~is_good & ~held_out]
        )
        bytes_saved[held_out] = _bytes_saved(
            texts[held_out], *map(_make_compressor, dictionaries)
        )
    median_savings = (
        float(np.median(bytes_saved / np.maximum(lengths, 1))) if len(texts) else 0.0
    )
    calibration = Calibration.fit(
        _smoothed_savings_per_byte(bytes_saved, lengths, median_savings),
        is_good.astype(int),
        (~is_good).astype(int),
    )
    return CompressionModel(
        _train_dictionary(texts[is_good]),
        _train_dictionary(texts[~is_good]),
        median_savings,
        calibration,
    )


def score(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Add or replace the columns `size_difference` and `score`, the probability that the full `text` is good.

    Null and empty texts get the median difference and its corresponding score. Rows are scored independently, so
    duplicates get the same score. Other columns are preserved, and empty input produces empty output.
    """
    dictionaries = model.good, model.bad

    def make_kernel() -> Kernel:
        good_compressor, bad_compressor = map(_make_compressor, dictionaries)
        return lambda texts: pa.array(
            _bytes_saved(
                texts.cast("binary").to_pylist(), good_compressor, bad_compressor
            )
        )

    bytes_saved = map_texts(F.col("text"), "long", make_kernel)
    length = F.zeroifnull(F.octet_length("text"))
    with_savings = docs.withColumn(
        "size_difference",
        _smoothed_savings_per_byte(bytes_saved, length, model.typical),
    )
    return with_savings.withColumn(
        "score", F.expr(model.calibration.sql("size_difference"))
    )


def _sample_labeled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sampled texts and their labels. Labels are sampled first and broadcast to avoid shuffling the texts."""
    sampled_labels = (
        labels.where("quality IN (0, 1)")
        .selectExpr("doc_id", "quality = 1 AS good", "xxhash64(doc_id) AS draw")
        .distinct()
        .orderBy("draw", "good")
        .limit(max_rows)
    )
    examples = materialize(
        docs.select(
            "doc_id", *named(content=sanitize_text(F.col("text")).cast("binary"))
        )
        .join(F.broadcast(sampled_labels), "doc_id")
        .where(F.length("content") <= max_bytes // 16)
    )
    sizes = (
        examples.groupBy("draw")
        .agg(*named(size="sum(length(content))"))
        .toArrow()
        .sort_by("draw")
    )
    over_budget_keys = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_bytes
    ]
    if len(over_budget_keys):
        examples = examples.where(F.col("draw") < int(over_budget_keys[0]))
    sample = examples.toArrow().sort_by(
        [(name, "ascending") for name in ("draw", "good", "content")]
    )
    return sample["content"].to_numpy(), sample["good"].to_numpy()


def _split_segments(text: bytes, segment_size: int = _SEGMENT_BYTES) -> list[bytes]:
    return [
        text[start : start + segment_size]
        for start in range(0, len(text), segment_size)
    ]


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    """Train a Zstandard dictionary, falling back to the concatenated texts if there is too little data."""
    segment_size = min(_SEGMENT_BYTES, sum(map(len, texts)) // _MIN_TRAINING_SEGMENTS)
    if segment_size < 16:
        return b"".join(texts)
    segments = [
        segment for text in texts for segment in _split_segments(text, segment_size)
    ]
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES,
        segments,
        level=_COMPRESSION_LEVEL,
        k=200,
        d=6,
        split_point=1.0,
    ).as_bytes()


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=dict_data,
        write_dict_id=False,
        write_content_size=False,
    )


def _bytes_saved(
    texts: Sequence[bytes],
    good_compressor: zstandard.ZstdCompressor,
    bad_compressor: zstandard.ZstdCompressor,
) -> list[int]:
    return [
        sum(
            len(bad_compressor.compress(segment))
            - len(good_compressor.compress(segment))
            for segment in _split_segments(text)
        )
        for text in texts
    ]


def _smoothed_savings_per_byte(
    bytes_saved: np.ndarray | Column, length: np.ndarray | Column, median_savings: float
) -> np.ndarray | Column:
    return (bytes_saved + median_savings * _PRIOR_BYTES) / (length + _PRIOR_BYTES)
