"""Top-k itemset mining, with the support threshold derived during the search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from basketweave.functions.items import format_items
from basketweave.operators.combinations import (
    item_array_sql,
    extend_prefixes,
    item_columns,
)
from basketweave.operators.vocabulary import (
    EncodedBaskets,
    count_items,
    build_vocabulary_from_counts,
)
from basketweave.plans.measured import MeasuredFrame, checkpoint_and_measure
from basketweave.plans.ranking import rank_rows


def mine_top_k_itemsets(baskets: DataFrame, k: int, max_len: int) -> DataFrame:
    """Return the top ``k`` itemsets of 2 to ``max_len`` items as ``items, support, rank``.

    Itemsets are ordered by support descending, then by their space-joined text. A prefix has at
    least the support of its extensions and its text sorts first, so it always ranks higher. Only
    the current top ``k`` itemsets therefore need to be extended, regardless of ties.
    """
    if k < 1 or max_len < 2:
        raise ValueError(
            f"k must be at least 1 and max_len at least 2, not {k} and {max_len}"
        )
    counts = count_items(baskets)
    n_baskets = counts.metrics["n_baskets"]

    # Pairs of the most frequent items give a lower bound on the k-th itemset's support. If other
    # items also reach that bound, recount the pairs with those items included.
    top_items = counts.frame.orderBy(desc("support")).limit(k + 1)
    min_count = top_items.agg(F.min("support")).first()[0] or 1
    while True:
        # Code arrays are sorted descending, so assigning codes in reverse item order gives text order.
        encoded = build_vocabulary_from_counts(
            counts, n_baskets, min_count, order=[desc("item")]
        ).encode(baskets)
        top_k = _take_top_k(_count_itemsets(encoded, 2, {}, at_least=1), k)
        if _support_lower_bound(top_k, k) >= min_count:
            break
        min_count = _support_lower_bound(top_k, k)

    prefixes: dict[int, MeasuredFrame] = {}
    for length in range(3, min(max_len, encoded.widest) + 1):
        prefixes[length - 1] = top_k.where(f"size(codes) = {length - 1}")
        candidates = _count_itemsets(
            encoded, length, prefixes, at_least=_support_lower_bound(top_k, k)
        )
        top_k = _take_top_k(top_k.frame.unionByName(candidates), k)
    return rank_rows(top_k, _sort_keys()).select("items", "support", "rank")


def _sort_keys() -> list[Column | str]:
    return [desc("support"), "text"]


def _count_itemsets(
    baskets: EncodedBaskets,
    length: int,
    prefixes: dict[int, MeasuredFrame],
    at_least: int,
) -> DataFrame:
    deduplicated = baskets.without_copies
    itemsets = (
        extend_prefixes(deduplicated.frame, length, deduplicated.widest, prefixes)
        .groupBy(*item_columns(length))
        .agg(*deduplicated.vocabulary.tally.aggregates())
        .where(f"support >= {at_least}")
        .selectExpr(f"{item_array_sql(length)} AS codes", "support")
    )
    return baskets.vocabulary.decode(itemsets).withColumn("text", format_items("items"))


def _take_top_k(itemsets: DataFrame, k: int) -> MeasuredFrame:
    return checkpoint_and_measure(
        itemsets.orderBy(*_sort_keys()).limit(k), weakest="min(support)"
    )


def _support_lower_bound(top_k: MeasuredFrame, k: int) -> int:
    """Return a lower bound on the support of the final k-th itemset."""
    return top_k.metrics["weakest"] if top_k.rows == k else 1
