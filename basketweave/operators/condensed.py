"""Condensed representations: closed and maximal itemsets, generators and the negative border."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_prepend, col, explode, expr, posexplode

from basketweave.functions.items import leave_one_out_subsets
from basketweave.operators.containment import aggregate_itemsets
from basketweave.operators.search import search
from basketweave.operators.threshold import Threshold
from basketweave.operators.vocabulary import count_items, build_vocabulary_from_counts
from basketweave.plans.joins import lookup_join
from basketweave.plans.measured import MeasuredFrame, checkpoint_and_measure


def with_max_superset_support(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``superset_support``, the maximum support among each itemset's immediate supersets.

    Immediate subsets that are missing from the input are included with a null ``support``.
    """
    itemset_and_subsets = array_prepend(leave_one_out_subsets("items"), col("items"))
    return (
        itemsets.select(
            *by, "support", posexplode(itemset_and_subsets).alias("index", "items")
        )
        .where("size(items) > 0")
        .groupBy(*by, "items")
        .agg(
            expr("max(support) FILTER (WHERE index = 0) AS support"),
            expr("max(support) FILTER (WHERE index > 0) AS superset_support"),
        )
    )


def closed_itemsets(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the itemsets that have no proper superset with the same support.

    The input must have been mined without a length limit.
    """
    supports = with_max_superset_support(itemsets, by)
    return supports.where("support > coalesce(superset_support, 0)").drop(
        "superset_support"
    )


def maximal_itemsets(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the itemsets that have no frequent proper superset.

    The input must have been mined without a length limit.
    """
    supports = with_max_superset_support(itemsets, by)
    return supports.where("superset_support IS NULL").drop("superset_support")


def minimal_generators(itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """Return the itemsets that have no proper subset with the same support.

    ``itemsets`` must be a complete mining result over ``n_baskets`` baskets. That count is used as
    the support of the empty set.
    """
    table = checkpoint_and_measure(itemsets.select("items", "support"))
    subsets = table.frame.select(
        "*", explode(leave_one_out_subsets("items")).alias("part")
    )
    return (
        lookup_join(
            subsets,
            table.select("items AS part", "support AS part_support"),
            ["part"],
            "left",
        )
        .groupBy("items", "support")
        .agg(expr(f"min(coalesce(part_support, {n_baskets})) AS subset_support"))
        .where("support < subset_support")
        .drop("subset_support")
    )


def negative_border(baskets: DataFrame, threshold: Threshold) -> DataFrame:
    """Return infrequent itemsets whose proper subsets are all frequent, even those with support 0."""
    counts = count_items(baskets)
    n_baskets = counts.metrics["n_baskets"]
    vocabulary = build_vocabulary_from_counts(
        counts, n_baskets, threshold.count(n_baskets)
    )
    mined = search(vocabulary.encode(baskets))

    infrequent_items = counts.frame.where(
        f"item IS NOT NULL AND support < {vocabulary.min_count}"
    )
    multi_item_border = aggregate_itemsets(
        mined.baskets,
        _negative_border_itemsets(checkpoint_and_measure(mined.coded.select("codes"))),
    )
    return (
        vocabulary.decode(multi_item_border)
        .select("items", "support")
        .unionByName(infrequent_items.selectExpr("array(item) AS items", "support"))
    )


def _negative_border_itemsets(frequent: MeasuredFrame) -> DataFrame:
    """Return the encoded negative border itemsets that have two or more items."""
    split_itemsets = frequent.select(
        "slice(codes, 1, size(codes) - 1) AS stem", "element_at(codes, -1) AS tip"
    )
    pairs = split_itemsets.frame.where("size(stem) = 0 AND tip > 1").selectExpr(
        "stem", "tip", "explode(sequence(1, tip - 1)) AS next_tip"
    )
    prefixed = split_itemsets.where("size(stem) > 0")
    prefix_matches = lookup_join(
        prefixed.frame, prefixed.select("stem", "tip AS next_tip"), ["stem"]
    )
    candidates = pairs.unionByName(prefix_matches.where("next_tip < tip")).selectExpr(
        "concat(stem, array(tip, next_tip)) AS codes"
    )
    subsets = lookup_join(candidates, frequent, ["codes"], "left_anti").select(
        col("codes").alias("candidate"),
        explode(leave_one_out_subsets("codes")).alias("codes"),
    )
    return (
        lookup_join(subsets, frequent, ["codes"], "left_semi")
        .groupBy("candidate")
        .count()
        .where("count = size(candidate)")
        .selectExpr("candidate AS codes")
    )
