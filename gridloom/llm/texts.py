"""Helpers for running vectorised kernels over a text column in Spark tasks, in size-bounded chunks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gridloom.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000

Kernel = Callable[[pa.Array], pa.Array]


class Pieces(NamedTuple):
    """The flattened words or lines of multiple texts. `owner` holds the index of each piece's source text."""

    values: pa.Array
    owner: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array) -> "Pieces":
        """Flatten an array with one list per text."""
        return cls(lists.flatten(), pc.list_parent_indices(lists).to_numpy())

    def where(self, mask: pa.Array) -> "Pieces":
        """Return the pieces where `mask` is true."""
        return Pieces(
            self.values.filter(mask), self.owner[mask.to_numpy(zero_copy_only=False)]
        )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size unless already configured. Call from entry points, never from operators.

    With Spark's defaults, batches of long texts use hundreds of megabytes of off-heap memory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_texts(
    text: Column,
    result_type: str,
    make_kernel: Callable[[], Kernel],
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a kernel to a text column. Each task creates it once and calls it on each chunk from `iter_text_chunks`."""

    @F.arrow_udf(result_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            yield from map(kernel, iter_text_chunks(batch, chunk_bytes))
        pa.default_memory_pool().release_unused()

    return apply_kernel(sanitize_text(text))


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the replacement character."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, each exceeding `chunk_bytes` by at most one text."""
    return slice_by_size(texts, pc.binary_length(texts).to_numpy() + 1, chunk_bytes)


def slice_by_size(rows, sizes: np.ndarray, limit: int) -> Iterator:
    """Yield consecutive slices of `rows`, each with a total size below `limit` plus the size of its last row."""
    bounds = [*run_starts(offsets(sizes)[:-1] // limit).tolist(), len(sizes)]
    return (rows[start:stop] for start, stop in pairwise(bounds))


def words(texts: pa.Array) -> Pieces:
    """Split texts on ASCII whitespace, dropping empty strings."""
    tokens = Pieces.of(pc.ascii_split_whitespace(texts))
    return tokens.where(pc.not_equal(tokens.values, ""))


def factorize(values) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def struct_array(**fields) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build a list array from flattened values and per-row list sizes."""
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)
