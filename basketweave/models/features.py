"""Encode baskets as multi-hot feature vectors that cover every item."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from basketweave.operators.dictionary import with_features
from basketweave.operators.threshold import Threshold
from basketweave.operators.vocabulary import Vocabulary, build_vocabulary
from basketweave.plans.measured import MeasuredFrame

# Bounds task memory: every task holds the full model, which has a few values per dimension.
MAX_DIMENSIONS = 1 << 18


@dataclass(frozen=True)
class ItemFeatures:
    """Maps each item to a feature dimension by frequency rank.

    If there are more items than dimensions, the ranks wrap around. As in feature hashing, items
    then share dimensions and none is dropped, but the most frequent never collide with each other.
    """

    vocabulary: Vocabulary
    n_dimensions: int

    @classmethod
    def fit(
        cls, baskets: DataFrame, most_dimensions: int = MAX_DIMENSIONS
    ) -> ItemFeatures:
        """Build a frequency-ranked vocabulary of all items in the baskets."""
        vocabulary = build_vocabulary(baskets, Threshold(min_count=1))
        return cls(vocabulary, max(1, min(vocabulary.table.rows, most_dimensions)))

    @property
    def items(self) -> DataFrame:
        """``item, support, dimension`` for every item."""
        return self.vocabulary.table.frame.selectExpr(
            "item", "support", f"{self._dimension} AS dimension"
        )

    def dimensions(self, baskets: DataFrame) -> MeasuredFrame:
        """Return each ``basket_id`` with the distinct ``dimensions`` of its in-vocabulary items."""
        dims_expr = (
            f"array_distinct(transform(codes, code -> {self._dimension})) AS dimensions"
        )
        return self.vocabulary.encode(baskets).table.select("basket_id", dims_expr)

    def transform(self, baskets: DataFrame) -> DataFrame:
        """Return ``basket_id``, in-vocabulary item ``codes`` and a sparse ``features`` vector."""
        encoded = self.vocabulary.encode(baskets).frame.selectExpr(
            "*", f"transform(codes, code -> string({self._dimension})) AS dimensions"
        )
        feature_names = list(map(str, range(self.n_dimensions)))
        return with_features(encoded, feature_names, "dimensions").drop("dimensions")

    @property
    def _dimension(self) -> str:
        return f"(code - 1) % {self.n_dimensions}"
