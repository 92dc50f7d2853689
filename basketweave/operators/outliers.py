"""Score baskets for outlier detection using the frequent patterns they contain (He et al., 2005)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketweave.operators.containment import SetIndex, score_baskets
from basketweave.operators.mining import mine
from basketweave.operators.threshold import Threshold


def score_typicality(
    baskets: DataFrame, threshold: Threshold, max_len: int
) -> DataFrame:
    """Score each basket by the frequent patterns it contains.

    ``n_patterns`` counts those patterns, and ``typicality`` is their combined support divided by
    the total support of all frequent patterns.
    """
    mined = mine(baskets, threshold, max_len)
    index = SetIndex(mined.coded)
    total_support = index.sets.gathered.selectExpr("sum(support)").first()[0] or 1
    return score_baskets(mined.baskets, index, "support", "sum").selectExpr(
        "basket_id",
        "n_sets AS n_patterns",
        f"coalesce(score, 0) / {total_support} AS typicality",
    )
