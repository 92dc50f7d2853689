"""Overlapping shopping missions (topics), learned by latent Dirichlet allocation.

In each pass, tasks infer the mission mixture of each basket, and Spark aggregates the expected
item counts per mission (Hoffman, Blei and Bach, 2010).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, desc, expr

from basketweave.models import mixing
from basketweave.models.features import MAX_DIMENSIONS, ItemFeatures
from basketweave.operators import blocks
from basketweave.operators.blocks import as_column
from basketweave.plans.joins import lookup_join
from basketweave.plans.limits import estimate_partitions
from basketweave.plans.measured import checkpoint
from basketweave.plans.ranking import top_n_per_group
from basketweave.sources.tables import create_small_dataframe

# Pickle these modules by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(blocks)
cloudpickle.register_pickle_by_value(mixing)

# Exponent controlling how quickly the learning rate decays across passes.
_LEARNING_DECAY = 0.51


@dataclass(frozen=True)
class MissionModel:
    """LDA model: missions are distributions over all items, and baskets are mixtures of missions.

    ``weights`` has shape ``(n_missions, n_dimensions)``. If the training baskets contain no items,
    it is ``None`` and the model has no missions.
    """

    features: ItemFeatures
    weights: np.ndarray | None

    @classmethod
    def fit(
        cls,
        baskets: DataFrame,
        n_missions: int,
        n_passes: int = 16,
        most_dimensions: int = MAX_DIMENSIONS,
        seed: int = 1,
    ) -> MissionModel:
        """Fit the model using variational Bayes, scanning the full dataset in each pass."""
        if n_missions < 2:
            raise ValueError(f"n_missions must be at least 2, not {n_missions}")
        features = ItemFeatures.fit(baskets, most_dimensions)
        if not features.vocabulary.table.rows:
            return cls(features, None)
        training_data = checkpoint(
            _repartition_features(features, baskets).select("dimensions")
        )
        weights = np.random.default_rng(seed).gamma(
            100, 0.01, (n_missions, features.n_dimensions)
        )
        for iteration in range(n_passes):
            learning_rate = (iteration + 2) ** -_LEARNING_DECAY
            weights += learning_rate * (
                _aggregate_expected_counts(training_data, weights)
                + 1 / n_missions
                - weights
            )
        return cls(features, weights)

    def item_probabilities(self) -> DataFrame:
        """Return ``mission, item, probability`` rows, with missions numbered from 1.

        Items that share a dimension split its probability in proportion to their support.
        """
        items = self.features.items
        if self.weights is None:
            schema = "mission long, item string, probability double"
            return create_small_dataframe(items.sparkSession, [], schema)
        weights = self.weights.T
        columns = {
            "dimension": np.arange(len(weights)),
            "weights": list(weights / weights.sum(0)),
        }
        dimension_weights = items.sparkSession.createDataFrame(pa.table(columns))
        totals = items.groupBy("dimension").agg(expr("sum(support) AS total"))
        dimensions = totals.join(dimension_weights, "dimension")
        return (
            lookup_join(items, dimensions, ["dimension"])
            .selectExpr(
                "item",
                "support / total AS part",
                "posexplode(weights) AS (index, weight)",
            )
            .selectExpr("index + 1L AS mission", "item", "part * weight AS probability")
        )

    def typical_items(self, count: int) -> DataFrame:
        """Return the top ``count`` items per mission as ``mission, rank, item, probability``."""
        order_by = [desc("probability"), "item"]
        top_items = top_n_per_group(
            self.item_probabilities(), count, order_by, by=["mission"]
        )
        return top_items.select("mission", "rank", "item", "probability")

    def mixes(self, baskets: DataFrame) -> DataFrame:
        """Infer mission mixtures as ``basket_id, shares``, with one share per mission.

        All shares are 0 for baskets with no vocabulary items.
        """
        if self.weights is None:
            return baskets.selectExpr("basket_id", "array_repeat(0D, 0) AS shares")
        affinities_bc = baskets.sparkSession.sparkContext.broadcast(
            _compute_affinities(self.weights)
        )
        mission_cols = _mission_columns(self.weights)

        def infer_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in mixing.gathered(batches):
                shares = map(as_column, mixing.shares(batch, affinities_bc.value))
                yield from pa.table(
                    [batch["basket_id"], *shares], ["basket_id", *mission_cols]
                ).to_batches()

        df = _repartition_features(self.features, baskets)
        schema = df.selectExpr(
            "basket_id", *(f"double(NULL) AS {name}" for name in mission_cols)
        ).schema
        return df.mapInArrow(infer_partition, schema).select(
            "basket_id", array(mission_cols).alias("shares")
        )

    def mission_shares(self, baskets: DataFrame) -> DataFrame:
        """Return all nonzero mission shares as ``basket_id, mission, share`` rows."""
        return (
            self.mixes(baskets)
            .selectExpr("basket_id", "posexplode_outer(shares) AS (index, share)")
            .where("share > 0")
            .selectExpr("basket_id", "index + 1L AS mission", "share")
        )


def _repartition_features(features: ItemFeatures, baskets: DataFrame) -> DataFrame:
    """Return the baskets' ``dimensions`` in balanced, task-sized partitions."""
    dimensions = features.dimensions(baskets)
    return dimensions.frame.repartition(
        estimate_partitions(baskets.sparkSession, dimensions.bytes)
    )


def _compute_affinities(weights: np.ndarray) -> np.ndarray:
    """Compute each dimension's likelihood per mission, divided by its maximum across missions."""
    totals = weights.sum(axis=1, keepdims=True)
    likelihoods = mixing.exp_digamma(weights) / mixing.exp_digamma(totals)
    return (likelihoods / likelihoods.max(axis=0)).astype(np.float32)


def _aggregate_expected_counts(
    training_data: DataFrame, weights: np.ndarray
) -> np.ndarray:
    """Run one E-step, summing expected counts per mission and dimension over all baskets."""
    affinities_bc = training_data.sparkSession.sparkContext.broadcast(
        _compute_affinities(weights)
    )
    mission_cols = _mission_columns(weights)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            mixing.compute_expected_counts(batch, affinities_bc.value)
            for batch in mixing.gathered(batches)
        )
        counts = sum(partials, np.zeros(affinities_bc.value.shape))
        nonzero = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            list(map(as_column, [nonzero, *counts[:, nonzero]])),
            ["dimension", *mission_cols],
        )

    schema = ", ".join(["dimension long", *(f"{name} double" for name in mission_cols)])
    totals = (
        training_data.mapInArrow(aggregate_partition, schema)
        .groupBy("dimension")
        .sum(*mission_cols)
        .toArrow()
    )
    affinities_bc.destroy()
    dimensions, *sums = (column.to_numpy() for column in totals.columns)
    counts = np.zeros(weights.shape)
    counts[:, dimensions] = sums
    return counts


def _mission_columns(weights: np.ndarray) -> list[str]:
    return [f"mission_{index}" for index in range(len(weights))]
