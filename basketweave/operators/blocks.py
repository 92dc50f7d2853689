"""Executor-side bitmap operations on blocks of dense baskets.

Itemsets are represented as a matrix with one row of codes per itemset, padded with code 0.
Arrays pass between Arrow and NumPy as raw buffers to avoid importing pandas on each worker.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Maximum baskets per block, reduced if the item-by-basket matrix would exceed the cell limit.
_MAX_BASKETS = 1 << 14
_MAX_CELLS = 1 << 25
# Process itemsets in batches small enough for their bitmaps to stay in the CPU cache.
_SETS_PER_BATCH = 256


class BitmapBlock:
    """Bitmap index over a block of baskets. ``bits[code]`` marks those containing the code."""

    def __init__(self, baskets: pa.RecordBatch, n_codes: int):
        codes = baskets["codes"]
        basket_idx = np.repeat(
            np.arange(len(codes)), np.from_dlpack(codes.value_lengths())
        )
        incidence = np.zeros((n_codes + 1, len(codes)), dtype=bool)
        incidence[np.from_dlpack(codes.flatten()), basket_idx] = True
        incidence[0] = True
        self.baskets = baskets
        self.bits = _pack_bits(incidence)

    def totals(self, itemsets: np.ndarray, columns: Sequence[str | None]) -> np.ndarray:
        """Sum each 64-bit column over the baskets matching each itemset. ``None`` counts them."""
        bit_slices = [self._binary_digits(column) for column in columns]
        return np.hstack(
            [
                [
                    sum(
                        weight * _popcount(matches & bitmap) for weight, bitmap in terms
                    )
                    for terms in bit_slices
                ]
                for _, matches in _iter_match_bitmaps(self.bits, itemsets)
            ]
        )

    def new_cells(
        self, itemsets: np.ndarray, picked: Sequence[list[int]]
    ) -> np.ndarray:
        """Return each itemset's support and count of basket-item cells not covered by ``picked``."""
        uncovered = self.bits.copy()
        uncovered[0] = 0
        for codes in picked:
            uncovered[codes] &= ~np.bitwise_and.reduce(self.bits[codes])
        return np.hstack(
            [
                [
                    _popcount(matches),
                    sum(
                        _popcount(matches & uncovered[codes])
                        for codes in itemsets[rows].T
                    ),
                ]
                for rows, matches in _iter_match_bitmaps(self.bits, itemsets)
            ]
        )

    def usages(self, itemsets: np.ndarray, picked: Sequence[list[int]]) -> np.ndarray:
        """Count baskets matching each itemset after removing the ``picked`` itemsets in order."""
        remaining = self.bits.copy()
        for codes in picked:
            remaining[codes] &= ~np.bitwise_and.reduce(remaining[codes])
        return np.hstack(
            [
                [_popcount(matches)]
                for _, matches in _iter_match_bitmaps(remaining, itemsets)
            ]
        )

    def holdings(self, itemsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the itemset indices and basket indices of all matches, in batches."""
        n_baskets = len(self.baskets)
        for rows, matches in _iter_match_bitmaps(self.bits, itemsets):
            match_mask = np.unpackbits(
                matches.view(np.uint8), axis=1, count=n_baskets
            ).view(bool)
            yield np.divmod(
                np.flatnonzero(match_mask) + rows.start * n_baskets, n_baskets
            )

    def scores(
        self, itemsets: np.ndarray, values: np.ndarray, aggregation: str
    ) -> list[np.ndarray]:
        """Return each basket's matching itemset count and the ``sum`` or ``min`` of their values."""
        combine, identity = {"sum": (np.add, 0.0), "min": (np.minimum, np.inf)}[
            aggregation
        ]
        n_baskets = len(self.baskets)
        n_matches = np.zeros(n_baskets, np.int64)
        score = np.full(n_baskets, identity)
        for rows, matches in _iter_match_bitmaps(self.bits, itemsets):
            match_mask = np.unpackbits(matches.view(np.uint8), axis=1, count=n_baskets)
            n_matches += match_mask.sum(axis=0, dtype=np.uint16)
            for value, flags in zip(values[rows], match_mask):
                combine(score, np.array([identity, value]).take(flags), out=score)
        return [n_matches, score]

    def _binary_digits(self, column: str | None) -> list[tuple[int, np.ndarray]]:
        """Split a column into ``(weight, bitmap)`` bit slices so it can be summed by popcount."""
        if column is None:
            return [(1, self.bits[0])]
        values = np.from_dlpack(self.baskets[column])
        deltas = values - values.min()
        bit_positions = range(int(deltas.max()).bit_length())
        bit_slices = [
            (1 << bit, _pack_bits(deltas >> bit & 1)) for bit in bit_positions
        ]
        return [(values.min(), self.bits[0]), *bit_slices]


def iter_blocks(
    batches: Iterable[pa.RecordBatch], n_codes: int
) -> Iterator[BitmapBlock]:
    """Split a task's record batches into bitmap blocks of bounded size."""
    block_size = max(64, min(_MAX_BASKETS, _MAX_CELLS // (n_codes + 1)))
    for batch in batches:
        for start in range(0, len(batch), block_size):
            yield BitmapBlock(batch.slice(start, block_size), n_codes)


def to_padded_matrix(itemsets: pa.ListArray) -> np.ndarray:
    """Convert lists of codes to a zero-padded matrix."""
    lengths = np.from_dlpack(itemsets.value_lengths())
    mask = np.arange(lengths.max(initial=1)) < lengths[:, None]
    matrix = np.zeros(mask.shape, np.int32)
    matrix[mask] = np.from_dlpack(itemsets.flatten())
    return matrix


def as_column(values: np.ndarray) -> pa.Array:
    """Convert a 1-D numeric NumPy array to an Arrow array."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(
        pa.from_numpy_dtype(values.dtype), len(values), buffers
    )


def _iter_match_bitmaps(
    bits: np.ndarray, itemsets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices of ``itemsets``, with a bitmap of matching baskets for each itemset."""
    for start in range(0, len(itemsets), _SETS_PER_BATCH):
        rows = slice(start, start + _SETS_PER_BATCH)
        first_codes, *other_codes = itemsets[rows].T
        matches = bits[first_codes]
        for codes in other_codes:
            matches &= bits[codes]
        yield rows, matches


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    packed = np.packbits(np.atleast_2d(flags), axis=1)
    return np.pad(packed, [(0, 0), (0, -packed.shape[1] % 8)]).view(np.uint64)


def _popcount(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
