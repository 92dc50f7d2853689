"""Binary classifiers that predict a basket's label from the itemsets it contains."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr

from basketweave.functions.items import leave_one_out_subsets, format_items
from basketweave.operators.comparisons import get_class_sizes, mine_classes
from basketweave.operators.containment import SetIndex, score_baskets
from basketweave.operators.dictionary import with_features
from basketweave.operators.threshold import Threshold
from basketweave.operators.vocabulary import EncodedBaskets, Vocabulary
from basketweave.plans.joins import lookup_join
from basketweave.plans.limits import estimate_partitions
from basketweave.plans.measured import checkpoint, checkpoint_and_measure
from basketweave.plans.ranking import rank_rows
from basketweave.sources.tables import create_small_dataframe

# Weights quantized to this step sum exactly, so scores do not depend on summation order.
_WEIGHT_STEP = 2.0**-32


@dataclass(frozen=True)
class RuleClassifier:
    """An interpretable decision list: the first matching rule applies (Liu, Hsu and Ma, 1998)."""

    vocabulary: Vocabulary
    index: SetIndex
    default: bool

    @classmethod
    def fit(
        cls,
        baskets: DataFrame,
        label_col: str,
        threshold: Threshold,
        max_len: int,
        min_confidence: Fraction,
    ) -> RuleClassifier:
        """Build rules from the frequent itemsets whose majority label meets ``min_confidence``."""
        n_true, n_false = get_class_sizes(baskets, label_col)
        mined = mine_classes(baskets, label_col, threshold, max_len)
        majority_support = "greatest(support_true, support - support_true)"
        rules = mined.named.where(
            f"{majority_support} * {min_confidence.denominator} >= support * {min_confidence.numerator}"
        ).selectExpr(
            "codes",
            "items",
            "support",
            "2 * support_true > support AS prediction",
            f"{majority_support} / support AS confidence",
        )
        ranked = rank_rows(
            rules, [desc("confidence"), desc("support"), format_items("items")]
        )
        return cls(mined.vocabulary.for_lookup, SetIndex(ranked), n_true > n_false)

    @property
    def rules(self) -> DataFrame:
        """The rules as ``rank, items, support, confidence, prediction``."""
        return self.index.sets.frame.select(
            "rank", "items", "support", "confidence", "prediction"
        )

    def predict(self, baskets: DataFrame) -> DataFrame:
        """Return ``basket_id, prediction`` and the applied rule's ``items, confidence``, if any."""
        scored = score_baskets(
            self.vocabulary.encode(baskets), self.index, "rank", "min"
        )
        best_ranks = scored.selectExpr("basket_id", "bigint(score) AS rank")
        return (
            lookup_join(best_ranks, self.index.sets, ["rank"], "left")
            .fillna({"prediction": self.default})
            .select("basket_id", "prediction", "items", "confidence")
        )


@dataclass(frozen=True)
class PatternClassifier:
    """Logistic regression with discriminative itemsets as features (Cheng et al., 2007)."""

    vocabulary: Vocabulary
    index: SetIndex
    intercept: float

    @classmethod
    def fit(
        cls, baskets: DataFrame, label_col: str, threshold: Threshold, max_len: int
    ) -> PatternClassifier:
        """Mine the labelled baskets and fit a ``weight`` for each item and significant itemset.

        If either class is missing or no patterns are found, the model predicts the base rate.
        """
        n_true, n_false = get_class_sizes(baskets, label_col)
        mined = mine_classes(baskets, label_col, threshold, max_len)
        features = SetIndex(
            _select_discriminative_patterns(mined.coded, n_true, n_false)
        )
        weights, intercept = [0.0] * features.sets.rows, math.log(
            (n_true + 1) / (n_false + 1)
        )
        if n_true and n_false and features.sets.rows:
            estimator = LogisticRegression(
                regParam=0.01, maxIter=20, tol=1e-4, weightCol="count"
            )
            model = estimator.fit(_build_training_examples(mined.baskets, features))
            weights, intercept = model.coefficients.toArray().tolist(), model.intercept
        quantized = (round(weight / _WEIGHT_STEP) * _WEIGHT_STEP for weight in weights)
        weights_df = create_small_dataframe(
            baskets.sparkSession, enumerate(quantized, 1), "rank long, weight double"
        )
        weighted = lookup_join(features.sets, weights_df, ["rank"]).select(
            "codes", "weight"
        )
        return cls(mined.vocabulary.for_lookup, SetIndex(weighted), intercept)

    @property
    def patterns(self) -> DataFrame:
        """The features as ``items, weight``. A positive weight makes a true label more likely."""
        return self.vocabulary.decode(self.index.sets.frame).select("items", "weight")

    def predict(self, baskets: DataFrame) -> DataFrame:
        """Return ``basket_id``, the ``probability`` of a true label, and the ``prediction``."""
        scored = score_baskets(
            self.vocabulary.encode(baskets), self.index, "weight", "sum"
        )
        log_odds = f"(coalesce(score, 0D) + {self.intercept!r}D)"
        probs = scored.selectExpr(
            "basket_id", f"1 / (1 + exp(-{log_odds})) AS probability"
        )
        return probs.selectExpr("*", "probability >= 0.5 AS prediction")


def _build_training_examples(baskets: EncodedBaskets, features: SetIndex) -> DataFrame:
    """Build ``features, label`` rows from deduplicated baskets, weighted by ``count``."""
    distinct_baskets = checkpoint(
        baskets.frame.groupBy("codes", expr("double(support_true) AS label"))
        .agg(expr("min(basket_id) AS kind"), expr("count(*) AS count"))
        .repartition(
            estimate_partitions(baskets.frame.sparkSession, baskets.table.bytes), "kind"
        )
    )
    matches = (
        features.matches(distinct_baskets, baskets.widest)
        .unionByName(distinct_baskets, allowMissingColumns=True)
        .groupBy("kind", "label", "count")
        .agg(expr("collect_list(string(rank)) AS ranks"))
    )
    dimensions = [str(rank + 1) for rank in range(features.sets.rows)]
    return checkpoint(
        with_features(matches, dimensions, "ranks").select("features", "label", "count")
    )


def _select_discriminative_patterns(
    patterns: DataFrame, n_true: int, n_false: int
) -> DataFrame:
    """Select single items, and itemsets more discriminative than their subsets, as ``codes, rank``.

    An itemset's chi-squared statistic must exceed that of each immediate subset by the log of the
    basket count, which is the Bayesian information criterion penalty for one extra parameter.
    """
    n = max(n_true + n_false, 1)
    residual = f"support_true - support * {n_true / n!r}D"
    variance = f"support * (1 - support / {n}) * {n_true * n_false / n**2!r}D"
    chi_squared = f"coalesce(try_divide(pow({residual}, 2), {variance}), 0)"
    scored = checkpoint_and_measure(
        patterns.selectExpr("codes", f"{chi_squared} AS separation")
    )
    subsets = scored.frame.select(
        col("codes").alias("whole"),
        col("separation").alias("own"),
        explode(leave_one_out_subsets("codes")).alias("codes"),
    )
    gains = (
        lookup_join(subsets, scored, ["codes"], "left")
        .groupBy(col("whole").alias("codes"))
        .agg(expr("min(own - coalesce(separation, 0)) AS gain"))
    )
    selected = gains.where(f"size(codes) = 1 OR gain > {math.log(n)!r}D")
    return rank_rows(selected, [desc("gain"), "codes"]).drop("gain")
