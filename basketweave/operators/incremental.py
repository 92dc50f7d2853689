"""Incrementally maintain exact frequent itemsets as baskets are inserted and deleted.

Itemsets are tracked below the support threshold, along with an upper bound on the support of all
untracked itemsets. Each batch of changes updates only the tracked supports and raises the bound by
the most that any untracked itemset could have gained. This usually avoids a full recompute until
the bound reaches the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketweave.operators.combinations import (
    item_array_sql,
    combinations,
    use_items_as_codes,
    item_columns,
)
from basketweave.operators.containment import SetIndex
from basketweave.operators.search import search
from basketweave.operators.threshold import Threshold
from basketweave.operators.vocabulary import count_items, build_vocabulary_from_counts
from basketweave.plans.joins import lookup_join, union_all
from basketweave.plans.measured import checkpoint, checkpoint_and_measure

# Margin below the support threshold in which itemsets are tracked, as a fraction of the threshold.
_HEADROOM = 0.4
# At this fraction of changed baskets, an incremental update costs as much as a full recompute.
_LARGE_CHANGE_RATIO = 0.25


@dataclass(frozen=True)
class TrackedItemsets:
    """Exact supports of tracked itemsets and all their subsets. ``ceiling`` bounds all others."""

    itemsets: DataFrame
    n_baskets: int
    ceiling: int

    def frequent(self, threshold: Threshold) -> DataFrame:
        """Return all itemsets that meet the support threshold."""
        min_count = threshold.count(self.n_baskets)
        if min_count <= self.ceiling:
            raise ValueError(
                f"sets with a support of {self.ceiling} or less aren't all tracked"
            )
        return self.itemsets.where(f"support >= {min_count}")


def track(baskets: DataFrame, threshold: Threshold, max_len: int) -> TrackedItemsets:
    """Mine the baskets at a lowered threshold to leave headroom for incremental updates."""
    counts = count_items(baskets)
    n_baskets = counts.metrics["n_baskets"]
    min_count = threshold.count(n_baskets)
    min_tracked_count = min_count - int(_HEADROOM * (min_count - 1))
    mined = search(
        build_vocabulary_from_counts(counts, n_baskets, min_tracked_count).encode(
            baskets
        ),
        max_len,
    )
    return TrackedItemsets(mined.itemsets, n_baskets, min_tracked_count - 1)


def update(
    tracked: TrackedItemsets,
    changes: DataFrame,
    baskets: DataFrame,
    threshold: Threshold,
    max_len: int,
) -> TrackedItemsets:
    """Apply ``changes``: baskets with a ``sign`` of 1 for inserts and -1 for deletes.

    ``baskets`` is the full table after the changes. It is read only for a full recompute, when the
    headroom is exhausted or the changes affect a large fraction of the table.
    """
    if changes.count() > _LARGE_CHANGE_RATIO * tracked.n_baskets:
        return track(baskets, threshold, max_len)
    encoded_changes = checkpoint_and_measure(
        use_items_as_codes(changes.select("items", "sign")),
        growth="coalesce(sum(sign), 0)",
        widest="coalesce(max(size(codes)), 0)",
    )
    previous = checkpoint_and_measure(
        tracked.itemsets.selectExpr("items AS codes", "support")
    )
    tracked_by_length = {
        length: previous.where(f"size(codes) = {length}")
        for length in range(1, max_len)
    }

    # Every untracked itemset contains a minimal untracked one (the negative border), whose proper
    # subsets are all tracked. Its support gain cannot exceed that of the minimal itemset.
    support_deltas = (
        combinations(
            encoded_changes.frame,
            length,
            encoded_changes.metrics["widest"],
            tracked_by_length,
        )
        .groupBy(*item_columns(length))
        .agg(expr("sum(sign) AS support"), expr("count_if(sign > 0) AS gain"))
        .selectExpr(
            f"{item_array_sql(length)} AS codes",
            "support",
            "gain",
            "false AS is_tracked",
        )
        for length in range(1, max_len + 1)
    )
    updated = checkpoint_and_measure(
        union_all(
            [
                previous.frame.selectExpr("*", "0L AS gain", "true AS is_tracked"),
                *support_deltas,
            ]
        )
        .groupBy("codes")
        .agg(
            expr("sum(support) AS support"),
            expr("sum(gain) AS gain"),
            expr("any(is_tracked) AS is_tracked"),
        ),
        largest_gain="coalesce(max(if(is_tracked, 0, gain)), 0)",
    )
    n_baskets = tracked.n_baskets + encoded_changes.metrics["growth"]
    ceiling = tracked.ceiling + updated.metrics["largest_gain"]
    if ceiling >= threshold.count(n_baskets):
        return track(baskets, threshold, max_len)
    itemsets = updated.frame.where("is_tracked").selectExpr("codes AS items", "support")
    return TrackedItemsets(itemsets, n_baskets, ceiling)


def compare_itemsets(
    old: TrackedItemsets, new: TrackedItemsets, changes: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return ``old_support, new_support, status`` for itemsets frequent before or after changes.

    Both supports are exact, even below the threshold, because a missing one is derived from the
    other and ``changes``. The status is ``entered``, ``left`` or ``stayed``.
    """
    combined = checkpoint(
        old.frequent(threshold)
        .selectExpr("items", "support AS was")
        .unionByName(
            new.frequent(threshold).selectExpr("items", "support AS now"), True
        )
        .groupBy("items")
        .agg(expr("max(was) AS was"), expr("max(now) AS now"))
    )
    unmatched_index = SetIndex(
        combined.where("was IS NULL OR now IS NULL").selectExpr("items AS codes")
    )
    support_deltas = unmatched_index.aggregate(
        use_items_as_codes(changes), expr("sum(sign) AS shift")
    )
    return lookup_join(
        combined, support_deltas.withColumnRenamed("codes", "items"), ["items"], "left"
    ).selectExpr(
        "items",
        "coalesce(was, now - shift) AS old_support",
        "coalesce(now, was + shift) AS new_support",
        "if(was IS NULL, 'entered', if(now IS NULL, 'left', 'stayed')) AS status",
    )
