"""Derive a subsumption hierarchy from item co-occurrence alone (Sanderson and Croft, 1999)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from basketweave.operators.pairs import find_frequent_encoded_pairs
from basketweave.operators.vocabulary import (
    EncodedBaskets,
    count_items,
    build_vocabulary_from_counts,
)
from basketweave.plans.joins import lookup_join
from basketweave.plans.measured import MeasuredFrame, checkpoint_and_measure


def derive_hierarchy(baskets: DataFrame, min_count: int = 2) -> DataFrame:
    """Return every item with its ``support, parent, root, depth, subtree_support``.

    Items are ranked by descending support, then lexicographically. An item's parent is the closest
    higher-ranked item that appears in at least ``min_count`` and at least half of its baskets, so
    the hierarchy is acyclic. An item without a parent is its own root. ``subtree_support`` is the
    number of baskets containing the item or any of its descendants, counting each basket once.
    """
    counts = count_items(baskets)
    vocabulary = build_vocabulary_from_counts(
        counts, counts.metrics["n_baskets"], min_count
    )
    encoded = vocabulary.encode(baskets)
    items = vocabulary.table
    self_paths = items.frame.selectExpr("code", "code AS above", "0L AS distance")
    paths = checkpoint_and_measure(
        _find_ancestors(_find_parents(encoded)).unionByName(self_paths)
    )
    nodes = paths.gathered.groupBy("code").agg(
        expr("max(if(distance = 1, above, NULL)) AS parent_code"),
        expr("max_by(above, distance) AS root_code"),
        expr("max(distance) AS depth"),
    )
    hierarchy = lookup_join(
        lookup_join(nodes, items, ["code"]),
        _compute_subtree_supports(encoded, paths),
        ["code"],
    )
    for role in ("parent", "root"):
        item_names = items.select(f"code AS {role}_code", f"item AS {role}")
        hierarchy = lookup_join(hierarchy, item_names, [f"{role}_code"], "left")

    infrequent_items = counts.frame.where(
        f"item IS NOT NULL AND support < {min_count}"
    ).selectExpr(
        "item",
        "support",
        "string(NULL) AS parent",
        "item AS root",
        "0L AS depth",
        "support AS subtree_support",
    )
    return hierarchy.select(*infrequent_items.columns).unionByName(infrequent_items)


def get_hierarchy_edges(hierarchy: DataFrame) -> DataFrame:
    """Return a hierarchy's ``child, parent`` edges in the format used by multilevel mining."""
    return hierarchy.where("parent IS NOT NULL").selectExpr("item AS child", "parent")


def _find_parents(baskets: EncodedBaskets) -> DataFrame:
    supports = baskets.vocabulary.table.select("code AS item_1", "support AS held")
    return (
        lookup_join(find_frequent_encoded_pairs(baskets), supports, ["item_1"])
        .where("2 * support >= held")
        .groupBy(col("item_1").alias("code"))
        .agg(expr("max(item_2) AS above"))
    )


def _find_ancestors(parents: DataFrame) -> DataFrame:
    """Find every ancestor (``above``) of each ``code`` and its ``distance``, using path doubling."""
    max_distance_sql = "coalesce(max(distance), 0)"
    paths = checkpoint_and_measure(
        parents.selectExpr("*", "1L AS distance"), longest=max_distance_sql
    )
    hops = 1
    while paths.metrics["longest"] == hops:
        frontier = paths.frame.where(f"distance = {hops}").selectExpr(
            "code", "above AS via"
        )
        extensions = paths.select(
            "code AS via", "above", f"distance + {hops} AS distance"
        )
        new_paths = lookup_join(frontier, extensions, ["via"]).drop("via")
        paths = checkpoint_and_measure(
            paths.gathered.unionByName(new_paths), longest=max_distance_sql
        )
        hops = 2 * hops
    return paths.frame


def _compute_subtree_supports(
    baskets: EncodedBaskets, paths: MeasuredFrame
) -> DataFrame:
    # Basket IDs may not be unique. Row IDs generated on checkpointed data are stable across retries.
    with_row_ids = baskets.without_copies.weighted.withColumn(
        "row", monotonically_increasing_id()
    )
    basket_items = with_row_ids.selectExpr("row", "weight", "explode(codes) AS code")
    ancestors = lookup_join(basket_items, paths, ["code"]).selectExpr(
        "row", "weight", "above AS code"
    )
    return (
        ancestors.distinct().groupBy("code").agg(expr("sum(weight) AS subtree_support"))
    )
