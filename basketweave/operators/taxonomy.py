"""Mining across the levels of a category hierarchy (Srikant and Agrawal, 1995)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketweave.operators.baskets import (
    reassemble_baskets,
    explode_baskets,
    with_basket_ids,
)
from basketweave.operators.search import search
from basketweave.operators.threshold import Threshold
from basketweave.operators.vocabulary import (
    EncodedBaskets,
    count_items,
    build_vocabulary_from_counts,
)
from basketweave.plans.joins import lookup_join
from basketweave.plans.measured import MeasuredFrame, checkpoint, checkpoint_and_measure


def build_ancestor_pairs(edges: DataFrame) -> MeasuredFrame:
    """Return the transitive closure of ``child, parent`` edges as ``item, ancestor`` pairs.

    The iteration runs only on categories, which are far fewer than leaf items, and each pass
    doubles the path length. Multiple parents and cycles are supported.
    """
    direct = checkpoint_and_measure(
        edges.selectExpr("child AS item", "parent AS ancestor").dropna().distinct()
    )
    category_paths = checkpoint_and_measure(
        lookup_join(
            direct.frame, direct.select("ancestor AS item"), ["item"], "left_semi"
        )
    )
    while (
        extended := _extend_paths(category_paths, category_paths)
    ).rows > category_paths.rows:
        category_paths = extended
    return _extend_paths(direct, category_paths)


def _extend_paths(paths: MeasuredFrame, extensions: MeasuredFrame) -> MeasuredFrame:
    """Return ``paths`` plus every path formed by appending one path from ``extensions``."""
    next_hops = extensions.select("item AS ancestor", "ancestor AS further")
    joined = lookup_join(paths.gathered, next_hops, ["ancestor"], "left")
    ancestor_pairs = joined.selectExpr(
        "item", "explode(array(ancestor, further)) AS ancestor"
    )
    return checkpoint_and_measure(ancestor_pairs.dropna().distinct())


def encode_with_ancestors(
    baskets: DataFrame, ancestors: MeasuredFrame, threshold: Threshold
) -> EncodedBaskets:
    """Encode baskets, adding any ancestors of their items that could be frequent.

    A category's support is at most the sum of its items' supports, so item counts alone prune most
    categories. The supports in the resulting vocabulary are these upper bounds.
    """
    counts = count_items(baskets)
    n_baskets = counts.metrics["n_baskets"]
    item_supports = counts.frame.where("item IS NOT NULL")
    self_and_ancestors = checkpoint(
        lookup_join(item_supports, ancestors.where("item != ancestor"), ["item"])
        .selectExpr("item", "ancestor AS name", "support")
        .unionByName(item_supports.selectExpr("item", "item AS name", "support"))
    )
    support_bounds = self_and_ancestors.groupBy(expr("name AS item")).agg(
        expr("sum(support) AS support")
    )
    vocabulary = build_vocabulary_from_counts(
        support_bounds, n_baskets, threshold.count(n_baskets)
    )

    lineages = (
        lookup_join(
            self_and_ancestors,
            vocabulary.table.select("item AS name", "code"),
            ["name"],
        )
        .groupBy("item")
        .agg(expr("collect_list(code) AS lineage"))
    )
    basket_items = lookup_join(
        explode_baskets(with_basket_ids(baskets), "basket_id"),
        lineages,
        ["item"],
        "left",
    )
    codes = expr("array_distinct(flatten(collect_set(lineage))) AS codes")
    return EncodedBaskets.of(
        vocabulary, reassemble_baskets(basket_items, ["basket_id"], codes)
    )


def mine_taxonomy_itemsets(
    baskets: DataFrame, edges: DataFrame, threshold: Threshold, max_len: int | None
) -> DataFrame:
    """Return frequent sets of items and categories in which no member is an ancestor of another."""
    ancestors = build_ancestor_pairs(edges)
    extended_baskets = encode_with_ancestors(baskets, ancestors, threshold)
    vocabulary = extended_baskets.vocabulary

    ancestor_pairs = lookup_join(
        ancestors.frame, vocabulary.table.select("item", "code"), ["item"]
    )
    ancestor_pairs = lookup_join(
        ancestor_pairs,
        vocabulary.table.select("item AS ancestor", "code AS ancestor_code"),
        ["ancestor"],
    ).selectExpr("sort_array(array(code, ancestor_code), false) AS codes")

    def drop_ancestor_pairs(length: int, level: DataFrame) -> DataFrame:
        return (
            lookup_join(level, ancestor_pairs, ["codes"], "left_anti")
            if length == 2
            else level
        )

    return search(
        extended_baskets, max_len, refine=drop_ancestor_pairs, recount_items=True
    ).itemsets
