"""Basket segmentation using k-means clustering."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, unwrap_udt

from basketweave.models.features import MAX_DIMENSIONS, ItemFeatures
from basketweave.operators.baskets import EXPLODE_DISTINCT_ITEMS_SQL
from basketweave.operators.vocabulary import count_items
from basketweave.plans.concurrency import run_concurrently
from basketweave.plans.joins import lookup_join
from basketweave.plans.measured import checkpoint, checkpoint_and_measure


def segment_baskets(
    baskets: DataFrame,
    n_segments: int,
    max_dimensions: int = MAX_DIMENSIONS,
    n_init: int = 2,
    seed: int = 1,
) -> DataFrame:
    """Run k-means on all items and return ``basket_id``, 1-based ``segment`` and ``distance``.

    Uses the lowest-cost model of ``n_init`` runs, with at most as many segments as distinct
    baskets. ``distance`` is the exact squared distance to the segment centroid.
    """
    vectors = checkpoint(ItemFeatures.fit(baskets, max_dimensions).transform(baskets))
    distinct_baskets = vectors.select(unwrap_udt("features")["indices"]).distinct()
    k = distinct_baskets.limit(n_segments).count()
    if k > 1:
        estimators = (
            KMeans(k=k, maxIter=12, tol=0.01, solver="row") for _ in range(n_init)
        )
        fit_jobs = (
            partial(kmeans.setSeed(seed + i).fit, vectors)
            for i, kmeans in enumerate(estimators)
        )
        models = run_concurrently(baskets.sparkSession, *fit_jobs)
        predictions = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(vectors)
    else:
        predictions = vectors.withColumn("prediction", lit(0))
    segments = predictions.selectExpr(
        "basket_id", "codes AS items", "prediction + 1L AS segment"
    )
    return compute_segment_distances(checkpoint(segments))


def compute_segment_distances(baskets: DataFrame) -> DataFrame:
    """Compute the squared distance from each basket's binary vector to its ``segment`` centroid.

    The distance equals the centroid's squared norm plus ``1 - 2 * share`` for each item in the
    basket, so the centroid never has to be collected into a vector.
    """
    item_counts = count_items(baskets, by=["segment"]).frame
    segment_sizes = item_counts.groupBy("segment").agg(expr("sum(opened) AS n_baskets"))
    shares = checkpoint_and_measure(
        lookup_join(
            item_counts.where("item IS NOT NULL"), segment_sizes, ["segment"]
        ).selectExpr("segment", "item", "support / n_baskets AS share")
    )
    squared_norms = shares.frame.groupBy("segment").agg(
        expr("sum(share * share) AS squared_length")
    )
    exploded = baskets.selectExpr("basket_id", "segment", EXPLODE_DISTINCT_ITEMS_SQL)
    basket_terms = (
        lookup_join(exploded, shares, ["segment", "item"], "left")
        .groupBy("basket_id", "segment")
        .agg(expr("sum(1 - 2 * share) AS shift"))
    )
    return lookup_join(basket_terms, squared_norms, ["segment"], "left").selectExpr(
        "basket_id",
        "segment",
        "greatest(coalesce(squared_length, 0D) + coalesce(shift, 0D), 0D) AS distance",
    )
