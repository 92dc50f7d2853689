"""Count, rank and group items, and prune infrequent items from baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, desc, expr, sort_array, struct, when

from basketweave.operators.baskets import (
    reassemble_baskets,
    explode_baskets,
    with_basket_ids,
)
from basketweave.operators.dictionary import ItemDictionary
from basketweave.operators.threshold import Threshold
from basketweave.operators.vocabulary import count_items
from basketweave.plans.joins import lookup_join
from basketweave.plans.limits import LITERAL_BYTES
from basketweave.plans.measured import MeasuredFrame, checkpoint_and_measure
from basketweave.plans.ranking import rank_rows


def item_counts(
    baskets: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return each item's ``support`` (basket count) and ``occurrences`` (including duplicates).

    ``aggregates`` are computed over the item's occurrences, and can use any basket column.
    """
    return (
        baskets.withColumn("items", sort_array("items"))
        .selectExpr("*", "posexplode_outer(items) AS (_place, item)")
        .where("item IS NOT NULL")
        .groupBy(*by, "item")
        .agg(
            expr("count_if(item IS DISTINCT FROM get(items, _place - 1)) AS support"),
            expr("count(*) AS occurrences"),
            *aggregates,
        )
    )


def find_frequent_items(
    baskets: DataFrame, threshold: Threshold, distinct: bool = True
) -> DataFrame:
    """Return ``item, support, n_baskets`` for items that meet the threshold, in a single scan.

    With ``distinct=False``, duplicate items within a basket are counted separately.
    """
    counts = count_items(baskets, distinct=distinct)
    n_baskets = counts.metrics["n_baskets"]
    frequent = counts.frame.where(
        f"item IS NOT NULL AND support >= {threshold.count(n_baskets)}"
    )
    return frequent.selectExpr("item", "support", f"{n_baskets}L AS n_baskets")


def rank_items(counts: DataFrame | MeasuredFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``rank``, ordered by support descending and then by item."""
    return rank_rows(counts, [desc("support"), "item"], by)


def assign_item_groups(
    ranked_items: DataFrame | MeasuredFrame, n_groups: int = 10_000
) -> DataFrame:
    """Bucket items by rank and add the group ID as ``gid``.

    Groups are of equal size, except that the last one also includes the remainder.
    """
    ranked_items = checkpoint_and_measure(ranked_items, n_items="count(*)")
    return ranked_items.frame.withColumn(
        "gid", group_id_for_rank("rank", ranked_items.metrics["n_items"], n_groups)
    )


def group_id_for_rank(rank_expr: str, n_items: int, n_groups: int) -> Column:
    """Return the :func:`assign_item_groups` group ID for a rank given as a SQL expression."""
    if n_groups < 1:
        raise ValueError(f"n_groups must be at least 1, not {n_groups}")
    return expr(
        f"least(({rank_expr} - 1) div {max(1, n_items // n_groups)} + 1, {n_groups})"
    )


def order_baskets(
    baskets: DataFrame,
    ranked_items: DataFrame | MeasuredFrame,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Filter baskets to their ranked items, deduplicated and sorted by rank. Drop empty baskets.

    Each ``carry`` column of ``ranked_items`` (string or numeric) is returned as an array aligned
    with ``items``.
    """
    fields = ["rank", "item", *carry]
    baskets = with_basket_ids(baskets)
    ranked_items = checkpoint_and_measure(ranked_items).select(*fields)
    dictionary = ItemDictionary.if_small(ranked_items, "rank", LITERAL_BYTES)
    if dictionary is not None:
        encoded_baskets = dictionary.encode(baskets, ["basket_id"]).where(
            "size(codes) > 0"
        )
        carry_columns = (dictionary.values(name).alias(name) for name in carry)
        return encoded_baskets.select(
            "basket_id", dictionary.values("item").alias("items"), *carry_columns
        )
    basket_items = lookup_join(
        explode_baskets(baskets, "basket_id"), ranked_items, ["item"], "left"
    )
    distinct_entries = collect_set(when(col("rank").isNotNull(), struct(*fields)))
    return (
        reassemble_baskets(
            basket_items, ["basket_id"], sort_array(distinct_entries).alias("entries")
        )
        .where("size(entries) > 0")
        .selectExpr(
            "basket_id", "entries.item AS items", *(f"entries.{name}" for name in carry)
        )
    )
