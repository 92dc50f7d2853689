"""Select a small set of patterns that together summarise dense data.

A *cell* is one item in one basket. In each iteration, both algorithms score all candidates in one
pass over the baskets, given the patterns selected so far, and collect only the best to the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import desc, expr

from basketweave.functions.items import format_items
from basketweave.operators.bitmaps import SetCounter
from basketweave.operators.blocks import BitmapBlock
from basketweave.operators.condensed import closed_itemsets
from basketweave.operators.search import MiningResult, search
from basketweave.operators.threshold import Threshold
from basketweave.operators.vocabulary import count_items, build_vocabulary_from_counts
from basketweave.plans.joins import lookup_join
from basketweave.plans.measured import MeasuredFrame, checkpoint_and_measure
from basketweave.sources.tables import create_small_dataframe


def select_greedy_cover(result: MiningResult, max_patterns: int) -> DataFrame:
    """Greedily select the itemsets covering the most new cells: ``pick_no, items, support, gain``.

    An itemset covers its cells in each basket that contains all of its items. Ties are broken by
    the formatted items in lexicographic order.
    """
    candidates = checkpoint_and_measure(result.coded.select("codes"))
    counter = SetCounter(result.baskets, candidates.frame, candidates.bytes)
    sort_order = [desc("gain"), format_items("items")]

    selected: list[Row] = []
    while len(selected) < max_patterns:
        count_new_cells = partial(
            BitmapBlock.new_cells, picked=[row["codes"] for row in selected]
        )
        scored = counter.add_up(count_new_cells, ["support", "gain"]).where("gain > 0")
        best = result.vocabulary.decode(scored).orderBy(*sort_order).first()
        if best is None:
            break
        selected.append(best)
    return create_small_dataframe(
        result.coded.sparkSession,
        [
            (rank, row["items"], row["support"], row["gain"])
            for rank, row in enumerate(selected, 1)
        ],
        "pick_no long, items array<string>, support long, gain long",
    )


def mine_compressing_patterns(baskets: DataFrame, threshold: Threshold) -> DataFrame:
    """Build a code table that losslessly compresses the baskets, including infrequent items.

    Baskets are encoded with non-overlapping patterns from the table, tried in ``pick_no`` order, and
    then with single items. A code used ``u`` times out of ``U`` takes ``log2(U / u)`` bits, and each
    pattern also incurs the cost of its table entry. The closed frequent itemset that saves the most
    bits is added repeatedly until none gives a saving (minimum description length: Vreeken, van
    Leeuwen and Siebes, 2011).

    Returns ``pick_no, items, support``, plus ``usage`` (the number of baskets encoded with the
    pattern), ``bits_saved`` by adding it, and ``total_bits`` after adding it.
    """
    counts = count_items(baskets)
    n_baskets = counts.metrics["n_baskets"]
    result = search(
        build_vocabulary_from_counts(
            counts, n_baskets, threshold.count(n_baskets)
        ).encode(baskets)
    )
    candidates = _closed_with_item_supports(result)
    candidate_codes = checkpoint_and_measure(candidates.frame.select("codes"))
    counter = SetCounter(result.baskets, candidate_codes.frame, candidate_codes.bytes)

    code_table, selected = _CodeTable(counts), []
    while True:
        usages = counter.add_up(
            partial(BitmapBlock.usages, picked=list(code_table.patterns)), ["usage"]
        )
        scored = lookup_join(usages, candidates, ["codes"]).withColumn(
            "saving", code_table.saving()
        )
        best = scored.where("saving > 0").orderBy(desc("saving"), "codes").first()
        if best is None:
            break
        code_table.add(best)
        values = (best[name] for name in ("codes", "support", "usage", "saving"))
        selected.append((len(code_table.patterns), *values, code_table.bits))
    schema = (
        "pick_no long, codes array<int>, support long, usage long, "
        "bits_saved double, total_bits double"
    )
    return result.vocabulary.decode(
        create_small_dataframe(baskets.sparkSession, selected, schema)
    ).drop("codes")


def _closed_with_item_supports(result: MiningResult) -> MeasuredFrame:
    """Return closed itemsets of two or more ``codes``, with each code's support in ``members``."""
    closed = closed_itemsets(result.coded.selectExpr("codes AS items", "support"))
    members = closed.where("size(items) > 1").selectExpr(
        "items AS codes", "support", "explode(items) AS code"
    )
    return checkpoint_and_measure(
        lookup_join(
            members,
            result.vocabulary.table.select("code", "support AS alone"),
            ["code"],
        )
        .groupBy("codes", "support")
        .agg(expr("sort_array(collect_list(struct(code, alone))) AS members"))
    )


class _CodeTable:
    """Tracks the description length and how many occurrences of each item the patterns cover.

    The length is ``U log U`` minus the sum of ``u log u``, so adding a pattern changes only the
    terms of its own items, and the other items never need to be enumerated.
    """

    def __init__(self, counts: MeasuredFrame):
        n_items, self._n_codes, self.bits = (
            counts.frame.where("item IS NOT NULL")
            .selectExpr(
                "count(*)",
                "coalesce(sum(support), 0)",
                f"{_weighted_log('sum(support)')} - sum({_weighted_log('support')})",
            )
            .first()
        )
        # A table entry is encoded as its items followed by a terminator symbol.
        self._bits_per_name = math.log2(n_items + 1)
        self._taken: Counter[int] = Counter()
        self.patterns: list[list[int]] = []

    def add(self, pattern: Row) -> None:
        """Append a pattern from a row with ``codes``, ``usage`` and ``saving``."""
        self.patterns.append(pattern["codes"])
        self._taken.update(dict.fromkeys(pattern["codes"], pattern["usage"]))
        self._n_codes -= (len(pattern["codes"]) - 1) * pattern["usage"]
        self.bits -= pattern["saving"]

    def saving(self) -> Column:
        """Return the bits a pattern would save, as an expression over ``members`` and ``usage``."""
        covered_entries = "".join(
            f", {code}, {usage}L" for code, usage in self._taken.items()
        )
        singleton_usage = f"(member.alone - coalesce(try_element_at(map(0, 0L{covered_entries}), member.code), 0))"
        item_delta = f"{_weighted_log(f'{singleton_usage} - usage')} - {_weighted_log(singleton_usage)}"
        return expr(
            f"{_weighted_log(f'{self._n_codes}L')}"
            f" - {_weighted_log(f'{self._n_codes}L - (size(members) - 1) * usage')}"
            f" + {_weighted_log('usage')}"
            f" + aggregate(members, 0D, (total, member) -> total + {item_delta})"
            f" - (size(members) + 1) * {self._bits_per_name}D"
        )


def _weighted_log(count: str) -> str:
    return f"if({count} > 0, ({count}) * log2({count}), 0D)"
