"""Vectorized text processing for Spark tasks, using byte arrays instead of Python objects."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Bytes of text a task processes at a time. Intermediate arrays are many times the input size.
SLICE_BYTES = 1 << 20
# Longer words are hashed individually; the rest use a vectorized hash over 8-byte chunks.
_LONG_WORD_BYTES = 32
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

BatchFunction = Callable[[pa.Array], pa.Array]


def make_word_byte_table(separators: bytes) -> np.ndarray:
    """Build a lookup table, indexed by byte value, that is True for non-separator bytes."""
    return ~np.isin(np.arange(256), list(separators))


NON_WHITESPACE_BYTES = make_word_byte_table(b" \t\n\v\f\r")


class WordSpans(NamedTuple):
    """Word offsets into a buffer of concatenated texts. ``counts`` is the word count per text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_byte_table: np.ndarray = NON_WHITESPACE_BYTES
    ) -> WordSpans:
        """Tokenize each text into maximal runs of the bytes allowed by ``word_byte_table``."""
        data, bounds = to_byte_buffer(texts)
        is_word_byte = word_byte_table[data]
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.diff(np.searchsorted(starts, bounds)))

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return counts_to_segment_ids(self.counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        word_and_gap_bounds = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return from_byte_buffer(self.data, word_and_gap_bounds)[::2]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(lengths.astype(np.uint64))
        for offset in range(0, _LONG_WORD_BYTES, 8):
            active_words = np.flatnonzero(lengths > offset) if offset else slice(None)
            excess_bits = 8 * np.maximum(offset + 8 - lengths[active_words], 0).astype(
                np.uint64
            )
            chunks = uint64_windows[self.starts[active_words] + offset] << excess_bits
            hashes[active_words] = mix64(hashes[active_words] ^ chunks)
        for idx in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[idx] : self.ends[idx]]
            )
        return hashes

    def shingles(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each ``ngram_size``-word shingle and the shingle count per text.

        A shorter text yields one shingle of all its words, and a text without words yields none.
        """
        word_hashes = self.hashes()
        bounds = counts_to_offsets(self.counts)
        words_remaining = np.repeat(bounds[1:], self.counts) - np.arange(
            len(word_hashes)
        )
        hashes = word_hashes.copy()
        for step in range(1, min(ngram_size, len(word_hashes))):
            extended_hashes = mix64(hashes[:-step]) ^ word_hashes[step:]
            np.copyto(
                hashes[:-step], extended_hashes, where=words_remaining[:-step] > step
            )
        is_shingle_start = words_remaining >= ngram_size
        is_shingle_start[bounds[:-1][self.counts > 0]] = True
        return hashes[is_shingle_start], np.maximum(
            self.counts - ngram_size + 1, self.counts > 0
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit values."""
    for shift in (32, 29):
        values = values ^ (values >> shift)
        values *= _ODD_MULTIPLIER
    return values ^ (values >> 32)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def deduplicate_segments(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the remaining values and segment lengths."""
    values = values.copy()
    bounds = counts_to_offsets(counts)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    is_first_occurrence = np.ones(len(values) + 1, bool)
    is_first_occurrence[1:-1] = values[1:] != values[:-1]
    is_first_occurrence[bounds] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return values[unique_indices], np.diff(np.searchsorted(unique_indices, bounds))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their boundary offsets."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array over ``data``, split at the offsets in ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over row slices of about ``size`` bytes (for texts) or elements (for lists)."""
    is_nested = pa.types.is_nested(values.type)
    ends = values.offsets.to_numpy()[1:] if is_nested else to_byte_buffer(values)[1][1:]
    split_points = [
        *np.flatnonzero(np.diff(ends // size, prepend=-1)).tolist(),
        len(values),
    ]
    return map(slice, split_points, split_points[1:])


def apply_in_slices(
    factory: Callable[[], BatchFunction],
    column: Column,
    result_type: str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply a batch function, created once per task, to slices of non-null texts or lists."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or factory()
            for row_slice in iter_slices(batch, size):
                yield batch_fn(batch[row_slice])

    # Mark as nondeterministic, or Spark inlines the UDF into every filter and function using it.
    return arrow_udf(process_batches, result_type).asNondeterministic()(column)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to a few slices for jobs started in this context, unless a size is set.

    By default, a text batch takes tens of megabytes and is held several times in off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES_SETTING)
