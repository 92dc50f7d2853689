"""Build the FP-growth data structures (Han, Pei and Yin, 2000) as queryable DataFrames.

All are derived from *ordered baskets*: frequent items only, sorted by support descending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    count,
    desc,
    expr,
    greatest,
    lit,
)

from basketweave.operators.items import order_baskets
from basketweave.operators.pairs import find_frequent_pairs
from basketweave.operators.vocabulary import EncodedBaskets
from basketweave.plans.joins import lookup_join
from basketweave.plans.measured import MeasuredFrame, checkpoint, checkpoint_and_measure
from basketweave.plans.ranking import rank_rows


def build_group_projections(
    baskets: DataFrame, groups: DataFrame | MeasuredFrame
) -> DataFrame:
    """Project baskets into one shard per item group, as ``basket_id, gid, items``.

    For each group in a basket, emit the ordered prefix ending at that group's last item. Each shard
    then has all the data needed to mine the itemsets whose rarest item is in that group.
    """
    return (
        order_baskets(baskets, groups, carry=["gid"])
        .selectExpr(
            "basket_id", "items", "gid AS gids", "posexplode_outer(gid) AS (index, gid)"
        )
        .where("gid IS DISTINCT FROM get(gids, index + 1)")
        .selectExpr("basket_id", "gid", "slice(items, 1, index + 1) AS items")
    )


def write_shards(projections: DataFrame, folder: str) -> None:
    """Write the output of :func:`build_group_projections` as Parquet, partitioned by group.

    Each shard can then be read independently. Write tasks sort their rows by group, and shards are
    many times larger than the input baskets, so the data is first rebalanced into evenly sized
    partitions, splitting large groups across several.
    """
    projections.hint("rebalance", "gid").write.partitionBy("gid").parquet(folder)


def count_group_items(
    projections: DataFrame, groups: DataFrame | MeasuredFrame, min_count: int
) -> DataFrame:
    """Return each shard's frequent items, ranked by support, the item's own group ID and item."""
    counts = (
        projections.selectExpr("gid", "explode_outer(items) AS item")
        .groupBy("gid", "item")
        .agg(expr("count(*) AS support"))
        .where(f"support >= {min_count}")
    )
    counts_with_groups = lookup_join(
        counts,
        checkpoint_and_measure(groups).select("item", "gid AS own_gid"),
        ["item"],
    )
    ranked_items = rank_rows(
        counts_with_groups, [desc("support"), "own_gid", "item"], by=["gid"]
    )
    return ranked_items.select("gid", "item", "support", "rank")


def build_prefix_counts(
    ordered_baskets: DataFrame, weight: str | None = None
) -> DataFrame:
    """Return one row per FP-tree node, as ``path, item, depth, support, item_total``.

    ``support`` counts the baskets that start with ``path``, whose last element is ``item``.
    """
    nodes = checkpoint(_count_prefixes(ordered_baskets, weight)).selectExpr(
        "*", "element_at(path, -1) AS item"
    )
    totals = nodes.groupBy("item").agg(expr("sum(support) AS item_total"))
    return lookup_join(nodes, totals, ["item"]).select(
        "path", "item", "depth", "support", "item_total"
    )


def build_conditional_bases(
    ordered_baskets: DataFrame, containing: str | None = None
) -> DataFrame:
    """Build each item's conditional pattern base, as ``item, prefix, weight``.

    ``prefix`` lists the more frequent items that precede ``item`` in a basket. ``containing``
    filters to rows where the given item is ``item`` or appears in ``prefix``.
    """
    first_index = lit(1)
    if containing is not None:
        ordered_baskets = ordered_baskets.where(array_contains("items", containing))
        first_index = greatest(array_position("items", containing) - 1, first_index)
    return (
        ordered_baskets.select("items", first_index.alias("first_index"))
        .selectExpr("*", "posexplode_outer(items) AS (index, item)")
        .where("index >= first_index")
        .groupBy("item", expr("slice(items, 1, index) AS prefix"))
        .agg(expr("count(*) AS weight"))
    )


def count_conditional_items(baskets: EncodedBaskets) -> DataFrame:
    """Count the frequent items in each conditional pattern base: ``item, other, support, rank``."""
    pairs = find_frequent_pairs(baskets).select("item", "other", "support")
    return rank_rows(pairs, [desc("support"), "other"], by=["item"])


def conditional_prefix_counts(
    bases: DataFrame, conditional_items: DataFrame
) -> DataFrame:
    """Build each item's conditional FP-tree, ordering path items by their conditional rank.

    Takes the results of :func:`build_conditional_bases` and :func:`count_conditional_items`, and
    returns ``item, path, depth, support``. The array collected per item is bounded by the number
    of frequent items.
    """
    item_orderings = conditional_items.groupBy("item").agg(
        expr("sort_array(collect_list(struct(rank, other))).other AS companions")
    )
    reordered = lookup_join(bases, item_orderings, ["item"]).selectExpr(
        "item", "array_intersect(companions, prefix) AS items", "weight"
    )
    return _count_prefixes(reordered, "weight", by=["item"])


def _count_prefixes(
    ordered_baskets: DataFrame, weight: str | None, by: Sequence[str] = ()
) -> DataFrame:
    return (
        ordered_baskets.selectExpr("*", "posexplode_outer(items) AS (_index, _last)")
        .where("_index IS NOT NULL")
        .groupBy(*by, expr("slice(items, 1, _index + 1) AS path"))
        .agg((F.sum(weight) if weight else count("*")).alias("support"))
        .selectExpr(*by, "path", "bigint(size(path)) AS depth", "support")
    )
