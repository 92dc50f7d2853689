"""Sampling and sketch estimates with known error, for when exact results are too expensive."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, theta_sketch_agg

from basketweave.functions.items import normalize_itemset
from basketweave.operators.baskets import EXPLODE_DISTINCT_ITEMS_SQL, with_basket_ids
from basketweave.operators.combinations import combinations
from basketweave.operators.containment import SetIndex
from basketweave.operators.mining import mine
from basketweave.operators.search import search
from basketweave.operators.threshold import Threshold
from basketweave.operators.vocabulary import build_vocabulary
from basketweave.plans.joins import lookup_join, shuffle_lookup_join
from basketweave.plans.limits import BROADCAST_BYTES, estimate_partitions
from basketweave.plans.measured import checkpoint, checkpoint_and_measure
from basketweave.plans.ranking import with_running_total

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# Basket width percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
_HASH_RANGE = 1 << 62


def estimate_frequent_itemsets(
    baskets: DataFrame,
    min_support: float,
    max_len: int,
    error: float,
    risk: float = 1e-6,
) -> DataFrame:
    """Estimate frequent itemsets from a sample, returning ``items, share_estimate``.

    With probability at least ``1 - risk``, every estimate is within ``error`` of the true relative
    support, so only itemsets that close to ``min_support`` can be misclassified. Single items are
    counted exactly. Their number bounds the number of possible itemsets, and Hoeffding's inequality
    then gives a sample size independent of the table size. Smaller tables are mined in full.
    """
    if not (0 < error < 1 and 0 < risk < 1):
        raise ValueError(
            f"error and risk must lie between 0 and 1, not {error} and {risk}"
        )
    baskets = with_basket_ids(baskets)
    vocabulary = build_vocabulary(baskets, Threshold(min_support))
    n_itemsets = sum(
        math.comb(vocabulary.table.rows, length) for length in range(max_len + 1)
    )
    min_sample_size = (math.log(4 * n_itemsets) - math.log(risk)) / (2 * error**2)
    # The sample size is itself random, so target several standard deviations above the minimum.
    target_size = (
        min_sample_size
        + math.sqrt(2 * min_sample_size * math.log(2 / risk))
        + 2 * math.log(2 / risk)
    )

    n_baskets = n_sampled = vocabulary.n_baskets
    if target_size < n_baskets:
        hash_cutoff = int(_HASH_RANGE * target_size / n_baskets)
        baskets = baskets.where(
            f"pmod(xxhash64(basket_id), {_HASH_RANGE}) < {hash_cutoff}"
        )
        n_sampled = baskets.count()
    sample = replace(
        vocabulary,
        n_baskets=n_sampled,
        min_count=Threshold(min_support).count(n_sampled),
    ).encode(baskets)
    return search(sample, max_len).itemsets.selectExpr(
        "items",
        f"support / if(size(items) = 1, {n_baskets}, {n_sampled}) AS share_estimate",
    )


def estimate_itemset_reach(
    baskets: DataFrame, owner_col: str, threshold: Threshold, max_len: int
) -> DataFrame:
    """Return frequent itemsets with ``reach``, their approximate count of distinct owners."""
    result = mine(baskets, threshold, max_len, keep=[owner_col])
    owner_baskets = result.baskets.frame.dropna(subset=owner_col)
    owner_sketch_sql = _hll_sketch_sql(f"`{owner_col}`")
    if result.baskets.are_wide:
        owner_baskets = owner_baskets.groupBy("codes").agg(
            expr(f"{owner_sketch_sql} AS owners")
        )
        owner_baskets = owner_baskets.repartition(
            estimate_partitions(baskets.sparkSession, result.baskets.table.bytes)
        )
        owner_sketch_sql = "hll_union_agg(owners)"
    reach = expr(f"hll_sketch_estimate({owner_sketch_sql}) AS reach")
    itemset_reach = SetIndex(result.named).aggregate(
        owner_baskets, reach, widest=result.baskets.widest
    )
    return itemset_reach.select("items", "support", "reach")


def estimate_mining_size(baskets: DataFrame) -> DataFrame:
    """Return one row of statistics for sizing a mining run.

    Items and pairs are aggregated into sketches rather than shuffled. ``pair_occurrences`` is exact;
    ``items_estimate``, ``pairs_estimate``, ``width_p50`` and ``width_p99`` are approximate.
    """
    hashed = checkpoint_and_measure(
        baskets.selectExpr(
            "sort_array(transform(array_distinct(items), item -> xxhash64(item))) AS codes"
        ).selectExpr("codes", "coalesce(array_size(codes), 0L) AS width"),
        widest="coalesce(max(width), 0)",
    )
    width_stats = hashed.frame.selectExpr(
        "coalesce(sum(width * (width - 1) div 2), 0) AS pair_occurrences",
        f"approx_percentile(width, array(0.5, 0.99), {_PERCENTILE_ACCURACY}) AS widths",
    ).selectExpr("pair_occurrences", "widths[0] AS width_p50", "widths[1] AS width_p99")
    items_estimate = hashed.frame.selectExpr("explode(codes) AS code").selectExpr(
        _distinct_estimate_sql("code")
    )
    pairs_estimate = combinations(hashed.frame, 2, hashed.metrics["widest"]).selectExpr(
        _distinct_estimate_sql("item_1", "item_2")
    )
    return width_stats.select(
        "pair_occurrences",
        items_estimate.scalar().alias("items_estimate"),
        pairs_estimate.scalar().alias("pairs_estimate"),
        "width_p50",
        "width_p99",
    )


def build_support_sketches(baskets: DataFrame, size_bits: int = 11) -> DataFrame:
    """Build one theta sketch of basket ids per item, returning ``item, sketch``.

    A sketch retains ``2 ** size_bits`` hashes, regardless of how many baskets contain the item.
    """
    return (
        with_basket_ids(baskets)
        .selectExpr("basket_id", EXPLODE_DISTINCT_ITEMS_SQL)
        .where("item IS NOT NULL")
        .groupBy("item")
        .agg(theta_sketch_agg("basket_id", size_bits).alias("sketch"))
    )


def estimate_supports(support_sketches: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Add a support ``estimate`` to rows with ``items``, using :func:`build_support_sketches` output.

    For an itemset with support ``s`` whose most frequent item has support ``M``, the standard error
    is about ``sqrt(s * M / 2 ** size_bits)``. Empty itemsets are dropped.
    """
    itemsets = checkpoint(
        itemsets.withColumn("items", normalize_itemset("items")).where(
            "size(items) > 0"
        )
    )
    exploded_items = (
        itemsets.select("items")
        .distinct()
        .selectExpr("items", "explode(items) AS item")
    )
    usage_counts = exploded_items.groupBy("item").agg(expr("count(*) AS uses"))
    required_sketches = checkpoint(
        lookup_join(support_sketches, usage_counts, ["item"])
    )
    sketch_sizes = required_sketches.selectExpr(
        "item", "uses", "length(sketch) + octet_length(item) + 32 AS n_bytes"
    )
    ranked_items = checkpoint_and_measure(
        with_running_total(
            sketch_sizes, col("n_bytes"), [desc("uses"), "item"], name="place"
        ).selectExpr(
            "item",
            "place",
            f"place <= {BROADCAST_BYTES.of(itemsets.sparkSession)} AS is_shipped",
        )
    )
    ordered_itemsets = checkpoint(
        lookup_join(exploded_items, ranked_items, ["item"])
        .groupBy("items")
        .agg(
            expr("sort_array(collect_list(struct(place, item))).item AS by_use"),
            expr("any(is_shipped) AS is_shipped"),
        )
        .where("size(by_use) = size(items)")
    )
    sketches = required_sketches.select("item", "sketch")
    broadcast_sketches = lookup_join(
        sketches, ranked_items.where("is_shipped"), ["item"], "left_semi"
    )
    estimates = _intersect_sketches(ordered_itemsets, sketches, broadcast_sketches)
    return lookup_join(itemsets, estimates, ["items"], "left").fillna(0, ["estimate"])


def _intersect_sketches(
    itemsets: DataFrame, sketches: DataFrame, broadcast_sketches: DataFrame
) -> DataFrame:
    """Intersect the item sketches of each itemset, returning ``items, estimate``.

    ``by_use`` lists each itemset's items from most to least used. Sketches are much larger than
    itemsets, so each itemset is shuffled to the sketch of its least used item, then joined with the
    sketch of its most used item from ``broadcast_sketches``. Only their intersection is shuffled to
    the remaining items. An itemset with no broadcast item is shuffled with one full sketch.
    """
    keyed_itemsets = itemsets.selectExpr("*", "element_at(by_use, -1) AS item")
    broadcast_join_input, shuffle_join_input = (
        shuffle_lookup_join(
            keyed_itemsets.where(condition), sketches, ["item"]
        ).selectExpr("items", "by_use", "sketch AS common", "by_use[0] AS item")
        for condition in ("is_shipped", "NOT is_shipped")
    )
    intersection_sql = "theta_intersection(common, sketch) AS common"
    partial_intersections = checkpoint(
        broadcast_join_input.join(broadcast(broadcast_sketches), "item")
        .unionByName(shuffle_lookup_join(shuffle_join_input, sketches, ["item"]))
        .selectExpr(
            "items",
            "slice(by_use, 2, greatest(size(by_use) - 2, 0)) AS others",
            intersection_sql,
        )
        .selectExpr(
            "items",
            "others",
            "theta_sketch_estimate(common) AS estimate",
            "if(size(others) > 0, common, NULL) AS common",
        )
    )
    is_complete = expr("size(others) = 0 OR estimate = 0")
    pending = partial_intersections.where(~is_complete).selectExpr(
        "items", "common", "explode(others) AS item"
    )
    return (
        shuffle_lookup_join(pending, sketches, ["item"])
        .selectExpr("items", intersection_sql)
        .groupBy("items")
        .agg(expr("theta_sketch_estimate(theta_intersection_agg(common)) AS estimate"))
        .unionByName(
            partial_intersections.where(is_complete).select("items", "estimate")
        )
    )


def _distinct_estimate_sql(*columns: str) -> str:
    return f"hll_sketch_estimate({_hll_sketch_sql(*columns)})"


def _hll_sketch_sql(*columns: str) -> str:
    """Return SQL for a HyperLogLog sketch of the distinct values, which may be of any type."""
    return f"hll_sketch_agg(xxhash64({', '.join(columns)}), {_REGISTER_BITS})"
