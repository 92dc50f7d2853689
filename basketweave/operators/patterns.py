"""Canonicalize, merge and rank itemsets, and index them by item."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, desc, expr

from basketweave.functions.items import normalize_itemset
from basketweave.plans.joins import union_all
from basketweave.plans.ranking import rank_rows


def canonicalize_itemsets(itemsets: DataFrame) -> DataFrame:
    """Deduplicate and sort each itemset's items in byte order, so ``10`` precedes ``9``."""
    return itemsets.withColumn("items", normalize_itemset("items"))


def filter_by_length(itemsets: DataFrame, max_len: int) -> DataFrame:
    """Return the itemsets with 1 to ``max_len`` items."""
    return itemsets.where(array_size("items").between(1, max_len))


def merge_itemsets(*itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate itemsets, returning each one's *maximum* support and input row count ``n_rows``.

    This reconciles partial counts over the same baskets. For counts over different baskets, use
    :func:`basketweave.operators.saved_runs.compute_support_bounds` instead.
    """
    combined = union_all(df.select(*by, "items", "support") for df in itemsets)
    return (
        canonicalize_itemsets(combined)
        .groupBy(*by, "items")
        .agg(expr("max(support) AS support"), expr("count(*) AS n_rows"))
    )


def rank_patterns(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode itemsets by item and add each itemset's ``rank`` among those containing the item.

    Itemsets are ordered by support descending. Ties are broken lexicographically, prefixes first.
    """
    exploded = itemsets.selectExpr(*by, "explode(items) AS item", "items", "support")
    return rank_rows(exploded, [desc("support"), "items"], by=[*by, "item"])


def build_item_index(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per item, with its itemsets in ``patterns`` sorted by support descending.

    The index file format requires all of an item's patterns in a single value. If they are too
    large for one row, use :func:`rank_patterns`, which returns the same data with no size limit.
    """
    sorted_patterns_expr = (
        "sort_array(collect_list(struct(-support AS weakness, items)))"
    )
    entry_expr = "struct(found.items, -found.weakness AS support)"
    return (
        itemsets.selectExpr(*by, "explode(items) AS item", "items", "support")
        .groupBy(*by, "item")
        .agg(
            expr(
                f"transform({sorted_patterns_expr}, found -> {entry_expr}) AS patterns"
            )
        )
    )
