"""Level-wise search for frequent itemsets, in order of increasing length.

Baskets are never partitioned by item. Each task counts candidates in its own partition and only the
partial counts are shuffled, so popular items, large groups and duplicate baskets cause no task skew
(count distribution: Agrawal and Shafer, 1996).

Sparse baskets are counted by streaming their combinations, dense ones using bitmaps.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from basketweave.operators import bitmaps
from basketweave.operators.combinations import (
    item_array_sql,
    combinations,
    item_columns,
    explode_subsets,
)
from basketweave.operators.vocabulary import EncodedBaskets, Vocabulary
from basketweave.plans.joins import lookup_join, union_all
from basketweave.plans.limits import BROADCAST_BYTES, parallelism
from basketweave.plans.measured import (
    MeasuredFrame,
    array_bytes,
    checkpoint,
    checkpoint_and_measure,
)

Strategy = Literal["auto", "combinations", "bitmaps"]
# Takes a length and the frequent itemsets of that length, and returns the ones to keep and extend.
RefineFn = Callable[[int, DataFrame], DataFrame]

# Rescanning a basket costs about as much as matching this many candidates against it.
_CANDIDATES_PER_READ = 4000
# Starting another pass costs each core about as much as this many matches.
_MATCHES_PER_PASS_STARTUP = 4_000_000_000
# Partial aggregates stay small up to this many itemsets.
_SMALL_ITEMSET_COUNT = 120_000
_MAX_LENGTHS_PER_PASS = 8
# Maximum ratio of subsets to pairs for a basket to be considered narrow.
_MAX_SUBSETS_PER_PAIR = 6


@dataclass(frozen=True)
class MiningResult:
    """The result of a frequent itemset search.

    ``coded`` holds ``codes`` arrays of at most ``longest`` elements and the tally's output columns.
    """

    baskets: EncodedBaskets
    coded: DataFrame
    longest: int | None = None

    @property
    def vocabulary(self) -> Vocabulary:
        """The vocabulary of frequent items."""
        return self.baskets.vocabulary

    @property
    def named(self) -> DataFrame:
        """The frequent itemsets with both ``codes`` and decoded ``items``."""
        return self.vocabulary.decode(self.coded, self.longest)

    @property
    def itemsets(self) -> DataFrame:
        """The frequent itemsets, plus the grouping columns and ``n_baskets`` when grouped."""
        group_cols = self.vocabulary.by
        size_cols = ["n_baskets"] if group_cols else []
        return self.named.select(
            *group_cols, "items", *self.vocabulary.tally.outputs, *size_cols
        )


def search(
    baskets: EncodedBaskets,
    max_len: int | None = None,
    strategy: Strategy = "auto",
    refine: RefineFn | None = None,
    recount_items: bool = False,
) -> MiningResult:
    """Find all frequent itemsets of at most ``max_len`` items, or of any length if ``None``.

    ``refine`` is applied at each length from 2 upward. Dropping a pair also prunes its supersets.
    Set ``recount_items`` when the vocabulary's counts differ from the counts in these baskets.
    """
    if strategy not in get_args(Strategy):
        raise ValueError(
            f"strategy must be one of {get_args(Strategy)}, not {strategy!r}"
        )
    if strategy == "bitmaps" and not bitmaps.has_integer_measures(baskets):
        raise ValueError("the strategy 'bitmaps' can add up integer columns only")
    vocabulary = baskets.vocabulary
    singletons = vocabulary.table.frame.selectExpr(
        "array(code) AS codes", *vocabulary.tally.outputs
    )
    if recount_items:
        singletons = count_combinations(baskets, 1)
    effective_max_len = (
        baskets.widest if max_len is None else min(max_len, baskets.widest)
    )
    if effective_max_len < 2:
        return MiningResult(
            baskets, singletons if effective_max_len == 1 else singletons.limit(0), 1
        )
    levels = [
        singletons,
        *_mine_longer_itemsets(baskets, effective_max_len, strategy, refine),
    ]
    return MiningResult(baskets, union_all(levels), effective_max_len)


def count_combinations(
    baskets: EncodedBaskets,
    length: int,
    frequent_by_length: Mapping[int, MeasuredFrame] | None = None,
) -> DataFrame:
    """Return the frequent itemsets of ``length`` items with their aggregates.

    Candidates are pruned using ``frequent_by_length``. Oversized baskets are not enumerated if they
    are too few to make an itemset frequent on their own. Instead, candidates are generated from the
    regular baskets and then looked up in the oversized ones.
    """
    baskets = baskets.without_copies if length > 1 else baskets
    vocabulary = baskets.vocabulary
    item_cols = item_columns(length)
    tally = vocabulary.tally
    regular, oversized, oversized_weight = baskets.split_giants
    combinations_df = combinations(
        regular.frame, length, regular.widest, frequent_by_length
    )
    counts = combinations_df.groupBy(*item_cols).agg(*tally.aggregates())
    if oversized is not None:
        candidates = checkpoint(
            counts.where(f"support >= {vocabulary.min_count - oversized_weight}")
        )
        matches = lookup_join(
            candidates.select(*item_cols),
            oversized.select("*", "code AS item_1"),
            ["item_1"],
        )
        for col_name in item_cols[1:]:
            basket_items = oversized.select("basket_id", f"code AS {col_name}")
            matches = lookup_join(
                matches, basket_items, ["basket_id", col_name], "left_semi"
            )
        counts = (
            candidates.unionByName(matches.groupBy(*item_cols).agg(*tally.aggregates()))
            .groupBy(*item_cols)
            .agg(*(F.sum(col_name).alias(col_name) for col_name in tally.outputs))
        )
    encoded_itemsets = counts.selectExpr(
        f"{item_array_sql(length)} AS codes", *tally.outputs
    )
    return vocabulary.keep_frequent(encoded_itemsets)


def _mine_longer_itemsets(
    baskets: EncodedBaskets, max_len: int, strategy: Strategy, refine: RefineFn | None
) -> Iterator[DataFrame]:
    vocabulary = baskets.vocabulary
    use_bitmaps = (
        bitmaps.is_dense(baskets) if strategy == "auto" else strategy == "bitmaps"
    )
    skip_pruning = (
        strategy == "auto"
        and not refine
        and _should_count_all_subsets(baskets, max_len)
    )
    frequent_by_length: dict[int, MeasuredFrame] = {}
    for length in range(2, max_len + 1):
        if use_bitmaps:
            previous_level = frequent_by_length.get(
                length - 1
            ) or vocabulary.table.select("array(code) AS codes")
            yield from _search_bitmaps(
                baskets, previous_level, length - 1, max_len, refine
            )
            return
        level = count_combinations(baskets, length, frequent_by_length)
        level = refine(length, level) if refine else level
        if skip_pruning or length == max_len:
            yield level
            continue
        checkpointed = frequent_by_length[length] = checkpoint_and_measure(
            level, held="coalesce(sum(support), 0)"
        )
        yield checkpointed.frame
        # A frequent itemset at the next level requires length + 1 frequent subsets at this one.
        if checkpointed.rows <= length:
            return
        itemsets_per_basket = checkpointed.metrics["held"] / vocabulary.n_baskets
        use_bitmaps = strategy == "auto" and bitmaps.should_use_bitmaps(
            baskets, checkpointed.rows, itemsets_per_basket
        )


def _should_count_all_subsets(baskets: EncodedBaskets, max_len: int) -> bool:
    """Return whether counting all subsets is cheaper than checkpointing each level for pruning."""
    lengths = range(2, max_len + 1)
    return (
        max_len <= _MAX_LENGTHS_PER_PASS
        and sum(math.comb(baskets.vocabulary.table.rows, length) for length in lengths)
        <= _SMALL_ITEMSET_COUNT
        and sum(math.comb(baskets.widest, length) for length in lengths)
        <= _MAX_SUBSETS_PER_PAIR * math.comb(baskets.widest, 2)
    )


def _search_bitmaps(
    baskets: EncodedBaskets,
    level: MeasuredFrame,
    length: int,
    max_len: int,
    refine: RefineFn | None,
) -> Iterator[DataFrame]:
    """Continue the search from ``level`` using bitmaps, counting one or more lengths per pass."""
    while True:
        max_steps = 1 if refine else min(max_len - length, _MAX_LENGTHS_PER_PASS)
        prefix_groups, candidate_counts = _group_by_prefix(level, length, max_steps)
        if not candidate_counts:
            return
        budget = _extra_candidate_budget(baskets, length + max_steps)
        steps = 1 + sum(
            n_extra <= budget for n_extra in accumulate(candidate_counts[1:])
        )
        candidates = _generate_candidates(prefix_groups, level, length, steps)
        length += steps
        counter = bitmaps.SetCounter(
            baskets, candidates, sum(candidate_counts[:steps]) * array_bytes(length)
        )
        frequent = baskets.vocabulary.keep_frequent(counter.tally())
        frequent = refine(length, frequent) if refine else frequent
        if length == max_len or steps == prefix_groups.metrics["widest"] - 1:
            yield frequent
            return
        checkpointed = checkpoint_and_measure(
            frequent, n_longest=f"count_if(size(codes) = {length})"
        )
        yield checkpointed.frame
        if checkpointed.metrics["n_longest"] <= length:
            return
        level = checkpointed.where(f"size(codes) = {length}")


def _group_by_prefix(
    level: MeasuredFrame, length: int, max_steps: int
) -> tuple[MeasuredFrame, list[int]]:
    """Group the level's itemsets by prefix (``stem``), collecting their last items as ``codes``.

    Each longer candidate consists of a prefix and two or more of its codes. Also returns the
    nonzero candidate counts for each of the next ``max_steps`` lengths.
    """

    def combination_count_sql(n_codes: int) -> str:
        factors = (
            f"double(size(codes) - {index}) / {index + 1}" for index in range(n_codes)
        )
        return f"coalesce(sum({' * '.join(factors)}), 0)"

    count_exprs = {
        f"choose_{n_codes}": combination_count_sql(n_codes)
        for n_codes in range(2, max_steps + 2)
    }
    prefix_groups = checkpoint_and_measure(
        level.gathered.groupBy(expr(f"slice(codes, 1, {length - 1}) AS stem")).agg(
            expr("sort_array(collect_list(element_at(codes, -1)), false) AS codes")
        ),
        widest="coalesce(max(size(codes)), 0)",
        **count_exprs,
    )
    return prefix_groups, [
        round(prefix_groups.metrics[name])
        for name in count_exprs
        if prefix_groups.metrics[name]
    ]


def _generate_candidates(
    prefix_groups: MeasuredFrame, level: MeasuredFrame, length: int, steps: int
) -> DataFrame:
    """Generate candidates up to ``steps`` items longer whose prefix and suffix are in ``level``."""
    candidates = explode_subsets(
        prefix_groups.frame, 2, steps + 1, prefix_groups.metrics["widest"]
    ).selectExpr("concat(stem, subset) AS grown")
    if length > 1:
        suffixes = candidates.selectExpr(
            "grown", f"slice(grown, -{length}, {length}) AS codes"
        )
        candidates = lookup_join(
            suffixes, level.select("codes"), ["codes"], "left_semi"
        )
    return candidates.selectExpr("grown AS codes")


def _extra_candidate_budget(baskets: EncodedBaskets, length: int) -> int:
    """Return how many extra candidates are cheaper to count now than in a separate pass."""
    spark = baskets.frame.sparkSession
    startup_cost_in_candidates = (
        _MATCHES_PER_PASS_STARTUP * parallelism(spark) // baskets.table.rows
    )
    max_broadcast_candidates = BROADCAST_BYTES.of(spark) // array_bytes(length)
    return min(
        _CANDIDATES_PER_READ + startup_cost_in_candidates,
        max_broadcast_candidates,
        _SMALL_ITEMSET_COUNT,
    )
