"""Generate item combinations from baskets incrementally, one item per step.

Each step explodes the items that follow the last selected item, so combinations stream through
generated code into a partial aggregate without being materialized. Prefixes that cannot match are
pruned before the next step expands them.

The input array column is ``codes``. Its elements are distinct and may be of any type, provided that
baskets and itemsets use the same ordering.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from basketweave.functions.items import normalize_itemset
from basketweave.plans.joins import lookup_join
from basketweave.plans.limits import BASKET_COMBINATIONS, parallelism
from basketweave.plans.measured import MeasuredFrame

# Number of starting items assigned to each split of a wide basket.
_FIRST_ITEMS_PER_SPLIT = 16


def item_columns(length: int) -> list[str]:
    """Return the column names for a combination, one per item."""
    return [f"item_{depth}" for depth in range(1, length + 1)]


def item_array_sql(length: int) -> str:
    """Return a SQL expression that combines the :func:`item_columns` into an array."""
    return f"array({', '.join(item_columns(length))})"


def use_items_as_codes(df: DataFrame) -> DataFrame:
    """Use normalized ``items`` as ``codes``, for passes too short to justify encoding."""
    return df.withColumn("codes", normalize_itemset("items")).drop("items")


def max_width_per_task(spark: SparkSession, length: int) -> int:
    """Return the maximum basket width that one task may expand into combinations of ``length``."""
    return int((BASKET_COMBINATIONS.of(spark) * math.factorial(length)) ** (1 / length))


def explode_first_items(
    baskets: DataFrame,
    length: int,
    max_width: int | None,
    n_prefixes: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Explode ``codes`` into ``item_1`` and its index ``at_1``.

    The number of combinations of ``length`` grows rapidly with basket width, so wide baskets are
    split across tasks to limit skew. Other baskets are not shuffled. ``max_width``, if known, allows
    the scan for wide baskets to be skipped. ``n_prefixes`` is an upper bound on the number of
    prefixes extended, which allows a higher width limit. Splits are distributed over ``tasks``
    partitions, by default one per core.
    """
    spark = baskets.sparkSession
    width_limit = max_width_per_task(spark, length)
    if n_prefixes is not None:
        budget_per_prefix = BASKET_COMBINATIONS.of(spark) // max(n_prefixes, 1)
        width_limit = max(
            width_limit, min(budget_per_prefix, max_width_per_task(spark, 2))
        )
    if max_width is not None and max_width <= width_limit:
        return baskets.selectExpr("*", "posexplode(codes) AS (at_1, item_1)")

    narrow = baskets.selectExpr(
        "*",
        f"posexplode(if(size(codes) <= {width_limit}, codes, NULL)) AS (at_1, item_1)",
    )
    step = _FIRST_ITEMS_PER_SPLIT
    offsets_sql = (
        f"if(size(codes) > {width_limit}, sequence(0, size(codes) - 1, {step}), NULL)"
    )
    wide = (
        baskets.selectExpr("*", f"explode({offsets_sql}) AS _start")
        .repartition(tasks or parallelism(spark))
        .selectExpr(
            "*", f"posexplode(slice(codes, _start + 1, {step})) AS (at_1, item_1)"
        )
        .withColumn("at_1", expr("_start + at_1"))
    )
    return narrow.unionByName(wide.drop("_start"))


def explode_next_items(df: DataFrame, depth: int) -> DataFrame:
    """Extend each combination with every later element: ``item_<depth>`` at index ``at_<depth>``."""
    return _explode_code_slice(df, depth, skip=1, reach="size(codes)")


def explode_next_or_same_items(df: DataFrame, depth: int) -> DataFrame:
    """Like :func:`explode_next_items`, but a combination may terminate by repeating its last item.

    This generates all lengths in one pass. Terminated combinations are padded with their last item.
    """
    is_terminated = f"at_{depth - 1} = at_{depth - 2}" if depth > 2 else "false"
    return _explode_code_slice(
        df, depth, skip=0, reach=f"if({is_terminated}, 1, size(codes))"
    )


def explode_subsets(
    baskets: DataFrame, min_len: int, max_len: int, max_width: int | None
) -> DataFrame:
    """Return one row per basket and ``subset`` of its ``codes`` within the given length range."""
    df = explode_first_items(baskets, max_len, max_width)
    for depth in range(2, max_len + 1):
        df = (
            explode_next_items(df, depth)
            if depth <= min_len
            else explode_next_or_same_items(df, depth)
        )
    return df.selectExpr("*", f"array_distinct({item_array_sql(max_len)}) AS subset")


def filter_by_itemsets(
    df: DataFrame, columns: Sequence[str], itemsets: MeasuredFrame
) -> DataFrame:
    """Keep rows whose ``columns`` match an itemset's ``codes``, which must have the same length."""
    keys = itemsets.select(
        *(f"codes[{index}] AS {name}" for index, name in enumerate(columns))
    )
    return lookup_join(df, keys, columns, "left_semi")


def extend_prefixes(
    baskets: DataFrame,
    length: int,
    max_width: int | None,
    prefixes: Mapping[int, MeasuredFrame],
) -> DataFrame:
    """Generate combinations like :func:`combinations`, but prune only by ``prefixes``."""
    is_pruned = all(depth in prefixes for depth in range(2, length))
    n_prefixes = sum(table.rows for table in prefixes.values()) if is_pruned else None
    df = explode_first_items(baskets, length, max_width, n_prefixes)
    for depth in range(1, length):
        if depth in prefixes:
            df = filter_by_itemsets(df, item_columns(depth), prefixes[depth])
        df = explode_next_items(df, depth + 1)
    return df


def combinations(
    baskets: DataFrame,
    length: int,
    max_width: int | None = None,
    allowed_subsets: Mapping[int, MeasuredFrame] | None = None,
) -> DataFrame:
    """Return one row per basket and combination of ``length`` codes, in :func:`item_columns`.

    ``allowed_subsets`` maps a length to the only subsets of that length a combination may contain.
    """
    allowed_subsets = allowed_subsets or {}
    item_cols = item_columns(length)
    df = extend_prefixes(baskets, length, max_width, allowed_subsets)
    if length - 1 in allowed_subsets:
        # Together with the prefix, these subsets cover every item pair in the combination.
        for subset in sorted({(*item_cols[:-2], item_cols[-1]), tuple(item_cols[1:])}):
            df = filter_by_itemsets(df, subset, allowed_subsets[length - 1])
    return df


def _explode_code_slice(df: DataFrame, depth: int, skip: int, reach: str) -> DataFrame:
    start = f"at_{depth - 1} + {skip}"
    return df.selectExpr(
        "*", f"posexplode(slice(codes, {start} + 1, {reach})) AS (_step, item_{depth})"
    ).selectExpr("* EXCEPT (_step)", f"{start} + _step AS at_{depth}")
