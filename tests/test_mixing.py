"""Tests comparing batched topic mixture inference with a per-basket reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from basketweave.models import mixing
from basketweave.models.topics import MissionModel
from tests.support.results import make_baskets_df


def compute_reference_mixture(affinities):
    """Return one basket's Dirichlet parameters and per-item topic (mission) responsibilities."""
    gamma, prev_gamma = np.ones(len(affinities)), 0
    while True:
        digammas = [
            (math.lgamma(x + 1e-6) - math.lgamma(x - 1e-6)) / 2e-6 for x in gamma
        ]
        responsibilities = affinities * np.exp(digammas)[:, None]
        responsibilities /= responsibilities.sum(axis=0)
        if np.abs(gamma - prev_gamma).mean() <= 1e-3:
            return gamma, responsibilities
        gamma, prev_gamma = responsibilities.sum(axis=1) + 1 / len(gamma), gamma


def test_batched_inference_matches_per_basket_reference():
    rng = np.random.default_rng(1)
    affinities = rng.gamma(0.3, size=(5, 60)).astype(np.float32)
    baskets = [
        rng.permutation(60)[:width] for width in [0, 60, *rng.integers(1, 30, 80)]
    ]
    table = pa.table({"dimensions": baskets})
    expected_shares = np.zeros((5, len(baskets)))
    expected_counts = np.zeros(affinities.shape)
    for basket_index, dimensions in enumerate(baskets[1:], start=1):
        gamma, responsibilities = compute_reference_mixture(affinities[:, dimensions])
        expected_shares[:, basket_index] = gamma / gamma.sum()
        expected_counts[:, dimensions] += responsibilities
    assert mixing.shares(table, affinities) == pytest.approx(expected_shares, abs=2e-3)
    assert mixing.compute_expected_counts(table, affinities) == pytest.approx(
        expected_counts, abs=1e-2
    )


def test_training_pass_counts_every_item_occurrence(any_spark):
    def fit_item_weights(n_copies):
        baskets_df = make_baskets_df(
            any_spark, [list("abc"), list("ab"), ["a"], None] * n_copies
        )
        return MissionModel.fit(baskets_df, n_missions=3, n_passes=1).weights.sum(
            axis=0
        )

    assert fit_item_weights(501) - fit_item_weights(1) == pytest.approx(
        2**-0.51 * np.array([1500, 1000, 500])
    )
