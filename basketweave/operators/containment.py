"""Set containment join: match baskets to the itemsets they contain.

The join key is an itemset's first few items. Basket keys are built one item at a time and pruned
when they match no itemset prefix, so the cost scales with the number of matches rather than the
cross product of baskets and itemsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, xxhash64

from basketweave.functions.items import normalize_itemset
from basketweave.operators import bitmaps
from basketweave.operators.combinations import (
    explode_first_items,
    explode_next_or_same_items,
    item_columns,
)
from basketweave.operators.search import MiningResult
from basketweave.operators.threshold import Threshold
from basketweave.operators.vocabulary import EncodedBaskets, encode_baskets
from basketweave.plans.joins import lookup_join
from basketweave.plans.limits import BROADCAST_BYTES, parallelism, estimate_partitions
from basketweave.plans.measured import checkpoint_and_measure

_KEY_ITEMS = 3
# Cost of looking up one pair of codes, expressed in bytes for partition sizing.
_PAIR_BYTES = 8
# Most pairs in very wide baskets are pruned, so cap estimated work at this multiple of input size.
_MAX_WORK_PER_BYTE = 256


class SetIndex:
    """An index of non-empty itemsets, checkpointed once for reuse across basket tables.

    ``itemsets`` must have a ``codes`` column and may have others. An itemset matches only baskets
    with the same values in the ``by`` columns.
    """

    def __init__(self, itemsets: DataFrame, by: Sequence[str] = ()):
        with_ids = itemsets.withColumn("set_id", monotonically_increasing_id())
        self.sets = checkpoint_and_measure(
            with_ids, longest="coalesce(max(size(codes)), 1)"
        )
        self._by = list(by)
        self._depth = min(self.sets.metrics["longest"], _KEY_ITEMS)

    def matches(
        self, baskets: DataFrame, widest: int | None = None, tasks: int | None = None
    ) -> DataFrame:
        """Return one row per basket and contained itemset, with ``set_id`` and the columns of both.

        The output ``codes`` come from the basket. Wide baskets are split over ``tasks`` partitions.
        """
        # Pad short itemset keys by repeating the last item, to match the basket combinations.
        key_cols = item_columns(self._depth)
        key_exprs = [
            f"coalesce(get(codes, {index}), try_element_at(codes, -1)) AS {name}"
            for index, name in enumerate(key_cols)
        ]
        df = explode_first_items(
            baskets, self._depth, widest, n_prefixes=self.sets.rows, tasks=tasks
        )
        for depth in range(1, self._depth):
            prefixes = self.sets.select(*self._by, *key_exprs[:depth])
            df = lookup_join(df, prefixes, [*self._by, *key_cols[:depth]], "left_semi")
            df = explode_next_or_same_items(df, depth + 1)

        suffix_sql = f"slice(codes, {self._depth + 1}, size(codes)) AS _rest"
        df = lookup_join(
            df,
            self.sets.select("* EXCEPT (codes)", *key_exprs, suffix_sql),
            [*self._by, *key_cols],
        )
        if self.sets.metrics["longest"] > self._depth:
            # Checking one code first short-circuits most rows without hashing the whole basket.
            df = df.where(
                "CASE WHEN size(_rest) = 0 THEN true"
                " WHEN NOT array_contains(codes, _rest[0]) THEN false"
                " ELSE size(_rest) = 1 OR size(array_except(_rest, codes)) = 0 END"
            )
        return df.drop(
            "_rest", *key_cols, *(f"at_{depth + 1}" for depth in range(self._depth))
        )

    def aggregate(
        self,
        baskets: DataFrame,
        *aggregates: Column,
        widest: int | None = None,
        tasks: int | None = None,
    ) -> DataFrame:
        """Aggregate over the baskets containing each itemset. Unmatched itemsets get 0."""
        totals = self.matches(baskets, widest, tasks).groupBy("set_id").agg(*aggregates)
        joined = lookup_join(self.sets, totals, ["set_id"], "left")
        return joined.fillna(0, totals.columns[1:]).drop("set_id")


def compute_itemset_supports(
    baskets: DataFrame,
    itemsets: DataFrame,
    *aggregates: Column,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``support`` and other aggregates over matching baskets to a DataFrame with ``items``.

    Duplicate itemsets are counted once but keep their own rows. Empty itemsets are dropped.

    Partitions are sized by the number of item pairs rather than bytes alone. Baskets with the same
    ``cluster_by`` values are clustered, so a task can count each such value once per itemset.
    """
    encoded_itemsets = encode_itemsets(itemsets)
    index = SetIndex(encoded_itemsets.table.gathered.select("codes").distinct())
    encoded_baskets = encoded_itemsets.vocabulary.encode(
        baskets, keep=baskets.drop("items").columns
    )
    agg_exprs = (expr("count(*) AS support"), *aggregates)
    df = encoded_baskets.frame
    n_partitions = _estimate_match_partitions(encoded_baskets)
    if n_partitions > parallelism(baskets.sparkSession):
        df = df.repartitionByRange(
            n_partitions, *cluster_by, xxhash64("basket_id", "codes")
        )
    totals = index.aggregate(
        df, *agg_exprs, widest=encoded_baskets.widest, tasks=n_partitions
    )
    return lookup_join(encoded_itemsets.table, totals, ["codes"]).select(
        *itemsets.columns, *totals.columns[1:]
    )


def encode_itemsets(itemsets: DataFrame) -> EncodedBaskets:
    """Encode non-empty itemsets with a vocabulary built from their ``items``, keeping all columns.

    Encoding baskets with this vocabulary drops items that appear in no itemset. Since popular items
    tend to appear in many itemsets, join keys start with the most selective items.
    """
    non_empty = itemsets.withColumn("items", normalize_itemset("items")).where(
        "size(items) > 0"
    )
    return encode_baskets(non_empty, Threshold(min_count=1), keep=itemsets.columns)


def match_patterns(mined: MiningResult, min_len: int = 1) -> DataFrame:
    """Return one row per mined basket and frequent itemset it contains, with the columns of both."""
    index = SetIndex(mined.named.where(f"size(codes) >= {min_len}"))
    return index.matches(mined.baskets.frame, mined.baskets.widest).drop("codes")


def score_baskets(
    baskets: EncodedBaskets,
    index: SetIndex,
    value_col: str,
    agg_func: Literal["sum", "min"],
) -> DataFrame:
    """Count each basket's matching itemsets as ``n_sets`` and aggregate their values as ``score``.

    The score is a double, and is null for baskets with no matches.
    """
    if bitmaps.is_dense(baskets) and index.sets.fits(BROADCAST_BYTES):
        itemsets = index.sets.select("codes", f"`{value_col}` AS value")
        return bitmaps.score_baskets(baskets, itemsets, agg_func)
    deduplicated = baskets.without_copies.frame.select("basket_id", "codes")
    matches = index.matches(deduplicated, baskets.widest).select(
        "basket_id", "set_id", value_col
    )
    return baskets.for_all_copies(
        matches.unionByName(deduplicated.select("basket_id"), allowMissingColumns=True)
        .groupBy("basket_id")
        .agg(
            expr("count(set_id) AS n_sets"),
            expr(f"double({agg_func}(`{value_col}`)) AS score"),
        )
    )


def aggregate_itemsets(baskets: EncodedBaskets, itemsets: DataFrame) -> DataFrame:
    """Return ``codes`` and the ``tally`` aggregates for distinct itemsets, frequent or not."""
    if bitmaps.is_dense(baskets):
        checkpointed = checkpoint_and_measure(itemsets.select("codes"))
        totals = bitmaps.SetCounter(
            baskets, checkpointed.frame, checkpointed.bytes
        ).tally()
        return lookup_join(checkpointed, totals, ["codes"], "left").fillna(
            0, baskets.vocabulary.tally.outputs
        )
    deduplicated = baskets.without_copies
    index = SetIndex(itemsets.select("codes"))
    aggregates = deduplicated.vocabulary.tally.aggregates()
    return index.aggregate(deduplicated.frame, *aggregates, widest=deduplicated.widest)


def _estimate_match_partitions(baskets: EncodedBaskets) -> int:
    n_pairs = int(baskets.table.metrics["n_pairs"])
    n_bytes = baskets.table.bytes
    work_bytes = min(n_bytes + _PAIR_BYTES * n_pairs, _MAX_WORK_PER_BYTE * n_bytes)
    return estimate_partitions(baskets.frame.sparkSession, work_bytes)
