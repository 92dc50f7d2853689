"""Frequent itemset mining over sliding windows with a one-day slide interval."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from basketweave.operators.combinations import (
    item_array_sql,
    combinations,
    use_items_as_codes,
    item_columns,
)
from basketweave.operators.threshold import Threshold
from basketweave.plans.joins import lookup_join, union_all
from basketweave.plans.measured import MeasuredFrame, checkpoint_and_measure


def explode_window_starts(window_days: int) -> Column:
    """Return an expression that generates one ``window_start`` row per window covering ``day``."""
    return expr(
        f"explode(sequence(date_sub(day, {window_days - 1}), day)) AS window_start"
    )


def mine_sliding_windows(
    baskets: DataFrame,
    window_days: int,
    threshold: Threshold,
    max_len: int,
    windows: DataFrame | MeasuredFrame | None = None,
) -> DataFrame:
    """Return each window's frequent itemsets as ``window_start, items, support, n_baskets``.

    The threshold is evaluated against each window's own basket count. ``baskets`` must have a date
    column ``day``. Itemsets are counted once per day and the daily counts summed, which avoids
    rescanning a basket for every window it falls in. If given, ``windows`` restricts mining to its
    ``window_start`` values.
    """
    if window_days < 1 or max_len < 1:
        raise ValueError(
            f"window_days and max_len must be positive: {window_days}, {max_len}"
        )
    dated_baskets = use_items_as_codes(
        baskets.select("day", "items").where("day IS NOT NULL")
    )
    window_stats = (
        dated_baskets.groupBy("day")
        .agg(expr("count(*) AS n_baskets"), expr("max(size(codes)) AS widest"))
        .select("*", explode_window_starts(window_days))
        .groupBy("window_start")
        .agg(expr("sum(n_baskets) AS n_baskets"), expr("max(widest) AS widest"))
    )
    if windows is not None:
        window_stats = lookup_join(window_stats, windows, ["window_start"], "left_semi")
    window_stats = checkpoint_and_measure(
        window_stats.withColumn("min_count", threshold.column(col("n_baskets"))),
        widest="coalesce(max(widest), 0)",
        lowest="coalesce(min(min_count), 1)",
    )

    levels: list[DataFrame] = []
    frequent_in_any_window: dict[int, MeasuredFrame] = {}
    for length in range(1, max_len + 1):
        # Before exploding into windows, prune itemsets whose total count is below every threshold.
        window_counts = (
            combinations(
                dated_baskets,
                length,
                window_stats.metrics["widest"],
                frequent_in_any_window,
            )
            .groupBy("day", *item_columns(length))
            .count()
            .withColumn(
                "overall",
                F.sum("count").over(Window.partitionBy(*item_columns(length))),
            )
            .where(f"overall >= {window_stats.metrics['lowest']}")
            .select("*", explode_window_starts(window_days))
            .groupBy("window_start", *item_columns(length))
            .agg(expr("sum(count) AS support"))
        )
        level = (
            lookup_join(window_counts, window_stats, ["window_start"])
            .where("support >= min_count")
            .selectExpr(
                "window_start",
                f"{item_array_sql(length)} AS codes",
                "support",
                "n_baskets",
            )
        )
        if length < max_len:
            frequent_in_any_window[length] = checkpoint_and_measure(level)
            level = frequent_in_any_window[length].frame
        levels.append(level)
    return union_all(levels).withColumnRenamed("codes", "items")
