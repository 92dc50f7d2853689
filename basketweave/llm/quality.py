"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is modelled as a multivariate Gaussian. Its covariance is shrunk towards the pooled
covariance and then towards a diagonal matrix (Friedman, *Regularized Discriminant Analysis*, 1989).
Training is a single aggregation over all labelled rows, and scoring is a map-only step that uses
precomputed Cholesky factors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    expr,
    lit,
    when,
    xxhash64,
    zip_with,
)

from basketweave.llm.columns import let, pack_rows, unpack_rows
from basketweave.llm.sieve import mark_candidate_rows
from basketweave.llm.text_statistics import STATISTICS, text_statistics
from basketweave.plans.joins import shuffle_lookup_join

MIN_SCORE = 0.7
# Variance floor, so that a feature that was constant in training cannot dominate the score.
_MIN_VARIANCE = 1e-2


@dataclass(frozen=True)
class ClassDensity:
    """A class's prior-weighted Gaussian density. ``whitening`` is the inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> ClassDensity:
        """Build a density, precomputing the Cholesky factorisation of the covariance."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(factor),
            math.log(prior) - np.log(factor.diagonal()).sum(),
        )

    def log_density(self, statistics: Column) -> Column:
        """Return the log density at ``statistics``, up to a constant shared by all classes."""
        rows = zip(self.whitening.tolist(), (self.whitening @ self.mean).tolist())
        row_literals = (
            f"struct(array({_format_double_literals(*weights)}), {_format_double_literals(offset)})"
            for weights, offset in rows
        )

        def add_square(acc: Column, row: Column) -> Column:
            products = zip_with(
                row["col1"], statistics, lambda weight, value: weight * value
            )
            return acc + aggregate(products, -row["col2"], lambda a, b: a + b) ** 2

        mahalanobis = aggregate(
            expr(f"array({', '.join(row_literals)})"), lit(0.0), add_square
        )
        return float(self.log_scale) - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Class densities for poor and good documents, or ``None`` for a class with no examples."""

    poor: ClassDensity | None
    good: ClassDensity | None

    def probability(self, statistics: Column) -> Column:
        """Return the probability that a document with these :func:`text_statistics` is good.

        Null texts and texts with no words score 0. Other texts score 1 if the training data had no
        poor documents, and 0 if it had only poor documents.
        """

        def compute_posterior(features: Column) -> Column:
            if self.poor is None or self.good is None:
                posterior = lit(float(self.poor is None))
            else:
                neg_log_odds = self.poor.log_density(features) - self.good.log_density(
                    features
                )
                posterior = 1 / (1 + exp(neg_log_odds))
            return when(features[0] > 0, posterior).otherwise(0.0)

        return let(statistics, compute_posterior)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column.

        The score depends only on the full, untruncated ``text``, so duplicate rows get the same
        score. Other columns pass through unchanged, and empty input produces empty output.
        """
        return documents.withColumn("score", self.probability(text_statistics()))

    def keep_good(
        self, documents: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Return the rows that score at least ``min_score``, with their columns unchanged."""
        scored = pack_rows(documents, score=self.probability(text_statistics()))
        return unpack_rows(scored.where(col("score") >= min_score))


def extract_quality_features(
    documents: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id, statistics`` per row. Passing ``labels`` prunes most unlabelled rows."""
    texts = documents.select("doc_id", "text")
    if labels is not None:
        texts = mark_candidate_rows(
            texts, labels, xxhash64(col("doc_id").cast("string"))
        ).where("survives")
    return texts.select("doc_id", text_statistics().alias("statistics"))


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    pooling: float = 0.5,
    shrinkage: float = 0.01,
) -> QualityModel:
    """Fit a model to ``doc_id, statistics`` features and ``doc_id, quality`` labels (1 is good).

    Labels other than 0 and 1, null ids and texts with no words are ignored. Labels are
    deduplicated, and a document with both labels counts towards both classes. ``pooling`` is the
    weight of the pooled covariance in each class covariance, and ``shrinkage`` is the minimum
    weight of the diagonal target. Small samples give a nearly singular covariance, so the diagonal
    always has a weight of at least one pseudo-observation per feature.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must be in [0, 1] and shrinkage in (0, 1]")
    valid_labels = (
        labels.where("quality IN (0, 1)").select("doc_id", "quality").distinct()
    )
    examples = features.select("doc_id", "statistics").where("statistics[0] > 0")
    moments = _compute_class_moments(
        shuffle_lookup_join(examples, valid_labels, ["doc_id"])
    )
    if not moments:
        return QualityModel(None, None)

    n_examples, _, total_cov = _summarize_moments(sum(moments.values()))
    class_stats = {
        label: _summarize_moments(matrix) for label, matrix in moments.items()
    }
    pooled_cov = (
        sum(count * covariance for count, _, covariance in class_stats.values())
        / n_examples
    )
    diagonal_cov = np.diag(np.maximum(total_cov.diagonal(), _MIN_VARIANCE))
    shrinkage = max(shrinkage, len(STATISTICS) / (len(STATISTICS) + n_examples))
    densities = {}
    for label, (count, mean, covariance) in class_stats.items():
        blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
        shrunk_cov = (1 - shrinkage) * blended_cov + shrinkage * diagonal_cov
        densities[label] = ClassDensity.of(count / n_examples, mean, shrunk_cov)
    return QualityModel(densities.get(0), densities.get(1))


def _format_double_literals(*values: float) -> str:
    return ", ".join(f"{value!r}D" for value in values)


def _compute_class_moments(examples: DataFrame) -> dict[int, np.ndarray]:
    """Return each class's moment matrix: the sum of outer products of ``(1, statistics...)``."""
    product_sums = (
        examples.selectExpr("quality", "array_prepend(statistics, 1D) AS entries")
        .selectExpr("*", "posexplode(entries) AS (i, left)")
        .selectExpr("quality", "i", "left", "posexplode(entries) AS (j, right)")
        .groupBy("quality", "i", "j")
        .agg(expr("sum(left * right)"))
    )
    moments: dict[int, np.ndarray] = {}
    for label, i, j, total in product_sums.collect():
        moments.setdefault(label, np.zeros([len(STATISTICS) + 1] * 2))[i, j] = total
    return moments


def _summarize_moments(moments: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the count, mean and covariance from a moment matrix."""
    count = moments[0, 0]
    mean = moments[0, 1:] / count
    return count, mean, moments[1:, 1:] / count - np.outer(mean, mean)
