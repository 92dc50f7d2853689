"""Minimum support threshold for frequent itemsets."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import ceil, greatest, lit


@dataclass(frozen=True)
class Threshold:
    """Relative (``min_support``) and absolute (``min_count``) support that an itemset must reach.

    A float ``min_support`` is multiplied in double precision and rounded up, so 0.07 of 100 baskets
    is 8; pass a ``Fraction`` for exact arithmetic. ``data_size`` overrides the basket count and is
    never validated against the data.
    """

    min_support: float | Fraction | None = None
    min_count: int = 1
    data_size: int | None = None

    def __post_init__(self) -> None:
        if self.min_support is not None and not 0 < self.min_support <= 1:
            raise ValueError(
                f"min_support must be above 0 and at most 1, not {self.min_support}"
            )
        if self.min_count < 1:
            raise ValueError(f"min_count must be at least 1, not {self.min_count}")
        if self.data_size is not None and self.data_size < 1:
            raise ValueError(f"data_size must be positive, not {self.data_size}")

    def count(self, n_baskets: int) -> int:
        """Return the minimum support count for the given number of baskets."""
        relative_count = math.ceil(
            (self.min_support or 0) * (self.data_size or n_baskets)
        )
        return max(self.min_count, relative_count)

    def column(self, n_baskets: Column) -> Column:
        """Return :meth:`count` as a column expression, for per-group basket counts."""
        size = n_baskets if self.data_size is None else lit(self.data_size).cast("long")
        if isinstance(self.min_support, Fraction):
            relative_count = (
                size * self.min_support.numerator / self.min_support.denominator
            )
        else:
            relative_count = size * float(self.min_support or 0)
        return greatest(ceil(relative_count), lit(self.min_count))
