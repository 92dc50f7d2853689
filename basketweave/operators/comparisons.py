"""Compare itemsets across weeks, classes, groups and support thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, to_date, trunc

from basketweave.operators.containment import SetIndex
from basketweave.operators.mining import frequent_itemsets, mine
from basketweave.operators.search import MiningResult
from basketweave.operators.threshold import Threshold
from basketweave.plans.joins import lookup_join


def emerging_itemsets(
    baskets: DataFrame,
    time_col: str,
    threshold: Threshold,
    max_len: int,
    growth: Fraction,
) -> DataFrame:
    """Find frequent itemsets whose relative support is at least ``growth`` times the prior week's.

    Returns ``week_start, items, support, previous_support``. Weeks start on Monday and are included
    only if the previous week has baskets. Each basket is also added to the following week with
    weight 0, so a single search yields the exact previous support of every itemset.
    """
    weekly = baskets.withColumn("week_start", trunc(to_date(time_col), "week"))
    weekly = weekly.where("week_start IS NOT NULL")
    replicated = weekly.selectExpr(
        "*", "explode(array(0, 1)) AS previous_support"
    ).selectExpr(
        "basket_id",
        "items",
        "date_add(week_start, 7 * previous_support) AS week_start",
        "1 - previous_support AS current",
        "previous_support",
    )
    itemsets = frequent_itemsets(
        replicated,
        threshold,
        max_len,
        by=["week_start"],
        weight="current",
        sums=["previous_support"],
    )
    previous_sizes = weekly.groupBy(
        expr("date_add(week_start, 7) AS week_start")
    ).count()
    current_sql = f"{_exact_count_sql('support')} * count * {growth.denominator}"
    previous_sql = (
        f"{_exact_count_sql('previous_support')} * n_baskets * {growth.numerator}"
    )
    return (
        lookup_join(itemsets, previous_sizes, ["week_start"])
        .where(f"{current_sql} >= {previous_sql}")
        .select("week_start", "items", "support", "previous_support")
    )


def mine_classes(
    baskets: DataFrame, label_col: str, threshold: Threshold, max_len: int
) -> MiningResult:
    """Mine the labelled baskets, counting those labelled true in ``support_true``."""
    labelled = baskets.withColumn("support_true", col(label_col).cast("int"))
    return mine(
        labelled.dropna(subset=label_col), threshold, max_len, sums=["support_true"]
    )


def get_class_sizes(baskets: DataFrame, label_col: str) -> tuple[int, int]:
    """Return the counts of baskets labelled true and false."""
    label = col(label_col)
    n_true, n_false = baskets.agg(count_if(label), count_if(~label)).first()
    return n_true, n_false


def find_contrast_patterns(
    baskets: DataFrame,
    label_col: str,
    threshold: Threshold,
    max_len: int,
    min_gap: Fraction,
) -> DataFrame:
    """Find frequent itemsets whose relative support differs between classes by at least ``min_gap``."""
    n_true, n_false = get_class_sizes(baskets, label_col)
    mined = mine_classes(
        baskets, label_col, threshold, max_len if n_true and n_false else 0
    )
    itemsets = mined.itemsets.selectExpr("*", "support - support_true AS support_false")
    gap_sql = f"abs({_exact_count_sql('support_true')} * {n_false} - {_exact_count_sql('support_false')} * {n_true})"
    scaled_min_gap = min_gap.numerator * n_true * n_false
    return itemsets.where(
        f"{gap_sql} * {min_gap.denominator} >= {scaled_min_gap}BD"
    ).selectExpr(
        "* EXCEPT (support)",
        f"try_divide(support_true, {n_true}) AS share_true",
        f"try_divide(support_false, {n_false}) AS share_false",
    )


def compute_itemset_distribution(
    baskets: DataFrame, group_col: str, threshold: Threshold, max_len: int
) -> DataFrame:
    """Compute the distribution of each frequent itemset across groups, such as stores.

    ``n_groups`` counts the groups containing the itemset, and ``n_frequent_groups`` those where it
    meets the threshold for the group's size. ``top_group`` is the group with the highest support,
    ``top_support``. Ties are broken by the smallest group value.
    """
    mined = mine(baskets, threshold, max_len, keep=[group_col])
    index = SetIndex(mined.named)
    encoded = mined.baskets.merge_copies(keep=[group_col])
    group_supports = (
        index.matches(encoded.weighted, encoded.widest)
        .groupBy("set_id", group_col)
        .agg(expr("sum(weight) AS count"))
    )
    min_counts = baskets.groupBy(group_col).agg(
        threshold.column(count("*")).alias("min_count")
    )
    distribution = (
        lookup_join(group_supports, min_counts, [group_col])
        .groupBy("set_id")
        .agg(
            expr("count(*) AS n_groups"),
            expr("count_if(count >= min_count) AS n_frequent_groups"),
            expr(f"min(struct(-count AS lack, `{group_col}` AS group)) AS top"),
        )
    )
    return lookup_join(distribution, index.sets, ["set_id"]).selectExpr(
        "items",
        "support",
        "n_groups",
        "n_frequent_groups",
        "top.group AS top_group",
        "-top.lack AS top_support",
    )


def sweep_thresholds(
    baskets: DataFrame, min_supports: Sequence[float], max_len: int
) -> DataFrame:
    """Count frequent itemsets and the baskets they cover for each minimum support and length.

    Returns ``min_support, n_items, min_count, n_itemsets, n_covered``. Baskets are mined once, at
    the lowest threshold. A basket is covered at a given length if its highest-support itemset of
    that length is frequent.
    """
    mined = mine(baskets, Threshold(min(min_supports)), max_len)
    index = SetIndex(
        mined.coded.selectExpr("codes", "size(codes) AS n_items", "support")
    )
    encoded = mined.baskets.without_copies
    max_supports = (
        index.matches(encoded.weighted, encoded.widest)
        .groupBy("basket_id", "weight", "n_items")
        .agg(expr("max(support) AS support"))
        .selectExpr("n_items", "support", "0L AS n_itemsets", "weight AS n_covered")
    )
    itemsets = index.sets.frame.selectExpr(
        "n_items", "support", "1L n_itemsets", "0L n_covered"
    )

    def build_cell_sql(min_support: float, length: int) -> str:
        min_count = Threshold(min_support).count(mined.vocabulary.n_baskets)
        predicate = f"n_items = {length} AND support >= {min_count}"
        return (
            f"struct({min_support!r}D AS min_support, {length}L AS n_items, "
            f"{min_count}L AS min_count, "
            f"coalesce(sum(n_itemsets) FILTER (WHERE {predicate}), 0) AS n_itemsets, "
            f"coalesce(sum(n_covered) FILTER (WHERE {predicate}), 0) AS n_covered)"
        )

    cells = [
        build_cell_sql(support, length)
        for support in min_supports
        for length in range(1, max_len + 1)
    ]
    grid = max_supports.unionByName(itemsets).selectExpr(
        f"array({', '.join(cells)}) AS cells"
    )
    return grid.selectExpr("inline(cells)")


def _exact_count_sql(count_sql: str) -> str:
    """Return SQL casting a count to decimal, so products don't overflow or lose precision."""
    return f"CAST({count_sql} AS DECIMAL(19))"
