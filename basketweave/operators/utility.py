"""High-utility itemset mining, independent of itemset frequency."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketweave.operators.combinations import (
    item_array_sql,
    combinations,
    item_columns,
)
from basketweave.plans.joins import union_all
from basketweave.plans.measured import MeasuredFrame, checkpoint_and_measure


def mine_high_utility_itemsets(
    df: DataFrame, min_share: Fraction, max_len: int
) -> DataFrame:
    """Find itemsets of up to ``max_len`` items with at least ``min_share`` of the total utility.

    ``df`` has ``basket_id, item`` and a positive integer ``utility``. An itemset's utility is the sum
    of its items' utilities over the baskets that contain it. Returns ``items, support, utility``.

    Utility is not anti-monotone, so the search is pruned on an upper bound, ``potential``: the
    itemset's utility plus each basket's highest item utilities for the remaining positions. This is
    much tighter than the usual transaction-weighted utility bound, especially for wide baskets.
    """
    if max_len < 1:
        raise ValueError(f"max_len must be at least 1, not {max_len}")
    baskets = checkpoint_and_measure(
        df.groupBy("basket_id", "item")
        .agg(expr("sum(utility) AS utility"))
        .groupBy("basket_id")
        .agg(
            expr("sort_array(collect_list(struct(item, utility))) AS entries"),
            expr("sum(utility) AS total"),
        )
        .selectExpr(
            "entries.item AS codes",
            "entries.utility AS earned",
            f"slice(sort_array(entries.utility, false), 1, {max_len}) AS best",
            "total",
        ),
        total="coalesce(sum(total), 0)",
        widest="coalesce(max(size(codes)), 0)",
    )
    min_utility = math.ceil(min_share * baskets.metrics["total"])

    candidates: dict[int, MeasuredFrame] = {}
    for length in range(1, max_len + 1):
        utility_terms = [f"earned[at_{depth}]" for depth in range(1, length + 1)]
        extension_terms = [
            f"coalesce(get(best, {index}), 0)" for index in range(max_len - length)
        ]
        candidates[length] = checkpoint_and_measure(
            combinations(baskets.frame, length, baskets.metrics["widest"], candidates)
            .groupBy(*item_columns(length))
            .agg(
                expr("count(*) AS support"),
                expr(f"sum({' + '.join(utility_terms)}) AS utility"),
                expr(
                    f"sum({' + '.join(utility_terms + extension_terms)}) AS potential"
                ),
            )
            .where(f"potential >= {min_utility}")
            .selectExpr(f"{item_array_sql(length)} AS codes", "support", "utility")
        )
        if candidates[length].rows <= length:
            break
    itemsets = union_all(level.frame for level in candidates.values())
    return itemsets.where(f"utility >= {min_utility}").withColumnRenamed(
        "codes", "items"
    )
