"""Vectorized variational inference of basket topic mixtures, run per task by the mission model.

Topics (shopping missions) are on the first axis of every matrix. ``affinities`` has one column per
feature dimension.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_BASKETS_PER_BATCH = 1 << 17
# Approximate number of items per padded batch, chosen to fit in the CPU cache.
_PADDED_BATCH_CELLS = 1 << 16
# A mixture has converged once its mean absolute change per topic, in items, is within this value.
_TOLERANCE = 1e-3
# Rounding error can prevent a very large basket's mixture from ever converging.
_MAX_ITERATIONS = 1000


def gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Buffer a task's record batches into tables large enough to fill the padded batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BASKETS_PER_BATCH:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def exp_digamma(counts: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(counts))`` to four digits, up to a per-column scale factor."""
    shifted = counts + 1.5
    series = shifted + shifted / (24 * shifted * shifted + 3.7)
    correction = 1 / counts + 1 / (counts + 1)
    return series * np.exp(correction.min(axis=0) - correction)


def shares(baskets: pa.Table, affinities: np.ndarray) -> np.ndarray:
    """Infer topic proportions, with one column per basket.

    Each column sums to 1, or to 0 if the basket has no ``dimensions``.
    """
    proportions = np.zeros((len(affinities), len(baskets)))
    for rows, padded_dims, mask in _iter_padded_batches(baskets):
        gamma = _infer_dirichlet_params(
            affinities.take(padded_dims, axis=1), mask
        ).astype(np.float64)
        proportions[:, rows] = gamma / gamma.sum(axis=0)
    return proportions


def compute_expected_counts(baskets: pa.Table, affinities: np.ndarray) -> np.ndarray:
    """Compute the expected count for each topic and dimension over these baskets (the E-step)."""
    counts = np.zeros(affinities.shape)
    for _, padded_dims, mask in _iter_padded_batches(baskets):
        responsibilities = affinities.take(padded_dims, axis=1)
        responsibilities *= exp_digamma(
            _infer_dirichlet_params(responsibilities, mask)
        )[:, None]
        responsibilities *= mask / responsibilities.sum(axis=0)
        for topic_counts, weights in zip(counts, responsibilities):
            np.add.at(
                topic_counts, padded_dims.ravel(), weights.ravel().astype(np.float64)
            )
    return counts


def _iter_padded_batches(
    baskets: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket baskets by width and yield batches of row indices, padded dimensions and a mask.

    The dimensions and mask have one column per basket. The mask is 0 at padded positions.
    """
    lists = baskets["dimensions"].combine_chunks()
    widths = np.from_dlpack(lists.value_lengths())
    dimensions = np.from_dlpack(lists.flatten())
    starts = np.cumsum(widths) - widths
    nonempty_rows = np.flatnonzero(widths)
    buckets = np.ceil(3 * np.log2(widths[nonempty_rows]))
    for bucket in np.unique(buckets):
        bucket_rows = nonempty_rows[buckets == bucket]
        positions = np.arange(widths[bucket_rows].max())[:, None]
        n_batches = min(
            len(bucket_rows),
            1 + len(bucket_rows) * len(positions) // _PADDED_BATCH_CELLS,
        )
        for rows in np.array_split(bucket_rows, n_batches):
            mask = positions < widths[rows]
            yield rows, dimensions[starts[rows] + positions * mask], mask.astype(
                np.float32
            )


def _infer_dirichlet_params(affinities: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return each basket's Dirichlet parameters (gamma) from the iteration where it converged."""
    n_topics, _, n_baskets = affinities.shape
    gamma = np.ones((n_topics, n_baskets), np.float32)
    final_gamma, rows, active = (
        gamma.copy(),
        np.arange(n_baskets),
        np.ones(n_baskets, bool),
    )
    for _ in range(_MAX_ITERATIONS):
        prev_gamma = gamma
        topic_weights = exp_digamma(gamma)
        scale = mask / np.einsum("kwn,kn->wn", affinities, topic_weights)
        gamma = (
            topic_weights * np.einsum("kwn,wn->kn", affinities, scale) + 1 / n_topics
        )
        converged = np.abs(gamma - prev_gamma).sum(axis=0) <= n_topics * _TOLERANCE
        converged_idx = np.flatnonzero(active & converged)
        final_gamma[:, rows[converged_idx]], active[converged_idx] = (
            gamma[:, converged_idx],
            False,
        )
        active_idx = np.flatnonzero(active)
        if not len(active_idx):
            break
        if 3 * len(active_idx) <= 2 * len(rows):
            affinities, mask, gamma, rows, active = (
                array.take(active_idx, axis=-1)
                for array in (affinities, mask, gamma, rows, active)
            )
    final_gamma[:, rows[active]] = gamma[:, active]
    return final_gamma
