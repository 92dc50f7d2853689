"""Mine frequent itemsets with exact support counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_remove,
    sort_array,
)

from basketweave.operators.search import MiningResult, Strategy, search
from basketweave.operators.threshold import Threshold
from basketweave.operators.vocabulary import AggregationSpec, build_vocabulary
from basketweave.plans.measured import checkpoint

NO_THRESHOLD = Threshold(min_count=1)


def mine(
    baskets: DataFrame,
    threshold: Threshold,
    max_len: int | None = None,
    *,
    by: Sequence[str] = (),
    weight: str | None = None,
    sums: Sequence[str] = (),
    keep: Sequence[str] = (),
    strategy: Strategy = "auto",
) -> MiningResult:
    """Mine itemsets as in :func:`frequent_itemsets`, also returning the encoded baskets for reuse.

    ``keep`` lists the columns to retain in the encoded baskets.
    """
    vocabulary = build_vocabulary(
        baskets, threshold, by, AggregationSpec(weight, tuple(sums))
    )
    return search(vocabulary.encode(baskets, keep), max_len, strategy)


def frequent_itemsets(
    baskets: DataFrame,
    threshold: Threshold,
    max_len: int | None = None,
    *,
    by: Sequence[str] = (),
    weight: str | None = None,
    sums: Sequence[str] = (),
    strategy: Strategy = "auto",
) -> DataFrame:
    """Return all frequent itemsets of at most ``max_len`` items, as ``items, support``.

    Args:
        baskets: Input baskets. They are scanned twice, so checkpoint them first if they are
            expensive to compute. Duplicate and null items are ignored; empty and null baskets
            count towards the threshold.
        threshold: Minimum support for an itemset to be frequent.
        max_len: Maximum itemset length to search, or ``None`` for no limit.
        by: Grouping columns. Each group is mined relative to its own basket count, returned as
            ``n_baskets``. Rows with a null grouping key are excluded.
        weight: Column with the number of baskets each row represents.
        sums: Columns to sum over the baskets that contain each itemset.
        strategy: Counting strategy for itemsets longer than pairs. Does not affect the result.
    """
    return mine(
        baskets, threshold, max_len, by=by, weight=weight, sums=sums, strategy=strategy
    ).itemsets


def itemsets_containing(
    baskets: DataFrame,
    item: str,
    threshold: Threshold,
    max_len: int | None = None,
    *,
    weight: str | None = None,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return the frequent itemsets containing ``item``, mining only the baskets that contain it.

    The threshold is still relative to all baskets.
    """
    agg_spec = AggregationSpec(weight, tuple(sums))
    needs_basket_count = (
        threshold.min_support is not None and threshold.data_size is None
    )
    n_baskets = (
        baskets.agg(*agg_spec.aggregates()).first()["support"]
        if needs_basket_count
        else 0
    )
    min_count = threshold.count(n_baskets or 0)

    conditional_baskets = checkpoint(
        baskets.where(array_contains("items", item)).select(
            *(
                name
                for name in ("basket_id", *agg_spec.inputs)
                if name in baskets.columns
            ),
            array_remove("items", item).alias("items"),
        )
    )
    remaining_len = None if max_len is None else max_len - 1
    conditional_itemsets = frequent_itemsets(
        conditional_baskets,
        Threshold(min_count=min_count),
        remaining_len,
        weight=weight,
        sums=sums,
    )
    empty_itemset = conditional_baskets.agg(*agg_spec.aggregates()).withColumn(
        "items", array().cast("array<string>")
    )
    itemsets = conditional_itemsets.unionByName(
        empty_itemset.where(f"support >= {min_count}")
    )
    itemsets = itemsets.withColumn("items", sort_array(array_append("items", item)))
    return (
        itemsets if remaining_len is None or remaining_len >= 0 else itemsets.limit(0)
    )


def count_item_combinations(
    baskets: DataFrame,
    max_len: int | None,
    containing: str | None = None,
    *,
    weight: str | None = None,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Count all observed itemsets with no threshold, optionally only those containing an item."""
    if containing is None:
        return frequent_itemsets(
            baskets, NO_THRESHOLD, max_len, weight=weight, sums=sums
        )
    return itemsets_containing(
        baskets, containing, NO_THRESHOLD, max_len, weight=weight, sums=sums
    )
