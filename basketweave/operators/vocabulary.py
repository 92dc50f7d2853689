"""Dictionary encoding of frequent items and baskets as integer codes.

An item's code is its rank, so 1 is the most frequent. Encoded baskets and itemsets store their
codes in descending order, because a search that starts from the rarest item scans the fewest
baskets. Raw text is scanned twice, to count and to encode; all later passes read the codes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    sort_array,
)

from basketweave.operators.baskets import (
    EXPLODE_DISTINCT_ITEMS_SQL,
    EXPLODE_OCCURRENCES_SQL,
    IS_FIRST_BASKET_ROW_SQL,
    reassemble_baskets,
    explode_baskets,
    with_basket_ids,
)
from basketweave.operators.combinations import max_width_per_task
from basketweave.operators.dictionary import ItemDictionary
from basketweave.operators.threshold import Threshold
from basketweave.plans.joins import lookup_join
from basketweave.plans.limits import (
    BROADCAST_BYTES,
    DICTIONARY_BYTES,
    LITERAL_BYTES,
    estimate_partitions,
)
from basketweave.plans.measured import MeasuredFrame, checkpoint_and_measure
from basketweave.plans.ranking import SortKeys, rank_rows

# Shuffling a basket once is cheaper than enumerating this many of its item pairs.
_MIN_PAIRS_FOR_SHUFFLE = 32
# Itemsets up to this length are decoded with one broadcast join per position.
_MAX_JOINED_POSITIONS = 8


@dataclass(frozen=True)
class AggregationSpec:
    """Aggregations computed for each itemset over the baskets that contain it.

    ``weight`` names a non-negative integer column that a basket adds to ``support`` instead of 1.
    ``sums`` lists numeric columns to sum, keeping their names. Nulls count as 0.
    """

    weight: str | None = None
    sums: tuple[str, ...] = ()

    @property
    def inputs(self) -> list[str]:
        """The input columns read from the baskets."""
        return list(
            dict.fromkeys([self.weight, *self.sums] if self.weight else self.sums)
        )

    @property
    def outputs(self) -> list[str]:
        """The output columns produced for each itemset."""
        return ["support", *self.sums]

    def aggregates(self) -> list[Column]:
        """Return the aggregate expressions that compute the outputs from one row per basket."""
        support_sql = (
            f"coalesce(sum(`{self.weight}`), 0)" if self.weight else "count(*)"
        )
        sum_exprs = (
            expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in self.sums
        )
        return [expr(f"{support_sql} AS support"), *sum_exprs]


COUNT_BASKETS = AggregationSpec()


@dataclass(frozen=True)
class Vocabulary:
    """Frequent items and their codes. ``table`` has ``item``, ``code`` and ``tally.outputs``.

    With ``by``, each group has its own codes, and ``table`` also has the grouping columns and the
    group's ``n_baskets`` and ``min_count``. Mining then needs no per-group logic, and a large group
    is distributed across all tasks like the rest of the data.
    """

    table: MeasuredFrame
    n_baskets: int
    min_count: int
    by: tuple[str, ...] = ()
    tally: AggregationSpec = COUNT_BASKETS

    @property
    def ranked(self) -> MeasuredFrame:
        """The items as ``item, support, rank``."""
        return self.table.select("item", "support", "bigint(code) AS rank")

    @property
    def for_lookup(self) -> Vocabulary:
        """A copy with the same codes, for baskets that lack the aggregation input columns."""
        return replace(self, tally=COUNT_BASKETS)

    def encode(self, baskets: DataFrame, keep: Sequence[str] = ()) -> EncodedBaskets:
        """Encode baskets, passing through the ``keep`` columns. Unknown items are dropped."""
        passthrough_cols = list(dict.fromkeys(["basket_id", *self.tally.inputs, *keep]))
        encode = (
            self._encode_by_join if self._dictionary is None else self._encode_in_place
        )
        return EncodedBaskets.of(self, encode(baskets, passthrough_cols))

    def decode(self, encoded: DataFrame, max_len: int | None = None) -> DataFrame:
        """Add sorted ``items`` decoded from ``codes``, plus any group columns. Rows must be distinct.

        ``max_len`` is an upper bound on itemset length that lets short itemsets avoid a shuffle.
        """
        group_cols = [*self.by, "n_baskets"] if self.by else []
        if self.table.fits(LITERAL_BYTES) and self._dictionary is not None:
            decoded = encoded.withColumn(
                "items", sort_array(self._dictionary.values("item"))
            )
        elif (
            max_len
            and max_len <= _MAX_JOINED_POSITIONS
            and self.table.fits(BROADCAST_BYTES)
        ):
            decoded = self._decode_places(encoded, max_len)
        else:
            exploded = encoded.selectExpr("*", "explode_outer(codes) AS code")
            decoded = lookup_join(
                exploded, self.table.select("code", "item", *group_cols), ["code"]
            )
            items = expr("sort_array(collect_list(item)) AS items")
            return decoded.groupBy(*group_cols, *encoded.columns).agg(items)
        return self._with_group(decoded, group_cols) if self.by else decoded

    def keep_frequent(self, itemsets: DataFrame) -> DataFrame:
        """Filter encoded itemsets to those whose ``support`` meets their threshold."""
        itemsets = itemsets.where(f"support >= {self.min_count}")
        if not self.by:
            return itemsets
        with_thresholds = self._with_group(itemsets, ["min_count"])
        return with_thresholds.where("support >= min_count").drop("min_count")

    @cached_property
    def _dictionary(self) -> ItemDictionary | None:
        return ItemDictionary.if_small(
            self.table.select("item", "code"), "code", DICTIONARY_BYTES
        )

    def _encode_by_join(
        self, baskets: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        keys = list(dict.fromkeys([*passthrough_cols, *self.by]))
        exploded = explode_baskets(with_basket_ids(baskets), *keys)
        codes = self.table.select(*self.by, "item", "code")
        encoded_items = lookup_join(exploded, codes, [*self.by, "item"], "left")
        encoded_baskets = reassemble_baskets(
            encoded_items, keys, expr("collect_set(code) AS codes")
        )
        return encoded_baskets.select(*passthrough_cols, "codes")

    def _encode_in_place(
        self, baskets: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Encode without a shuffle. With groups, the lookup key is the item prefixed by a group ID."""
        if "basket_id" not in baskets.columns:
            baskets = baskets.withColumn("basket_id", monotonically_increasing_id())
        if not self.by:
            return self._dictionary.encode(baskets, passthrough_cols)
        group_prefix = expr("min(code) || ' ' AS _group")
        groups = checkpoint_and_measure(
            self.table.gathered.groupBy(*self.by).agg(group_prefix)
        )
        entries = lookup_join(self.table, groups, self.by).selectExpr(
            "_group || item AS item", "code"
        )
        prefixed = lookup_join(baskets, groups, self.by, "left").withColumn(
            "_numbered", expr("transform(items, item -> _group || item)")
        )
        return ItemDictionary.of(entries, "code").encode(
            prefixed, passthrough_cols, "_numbered"
        )

    def _decode_places(self, encoded: DataFrame, max_len: int) -> DataFrame:
        item_cols = [f"_item_{position}" for position in range(max_len)]
        for position, name in enumerate(item_cols):
            with_code = encoded.selectExpr("*", f"get(codes, {position}) AS code")
            joined = lookup_join(
                with_code,
                self.table.select("code", f"item AS {name}"),
                ["code"],
                "left",
            )
            encoded = joined.drop("code")
        return encoded.withColumn(
            "items", sort_array(array_compact(array(item_cols)))
        ).drop(*item_cols)

    def _with_group(self, encoded: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Join group-level columns on an itemset's first code, since any code identifies the group."""
        with_code = encoded.selectExpr("*", "codes[0] AS code")
        return lookup_join(
            with_code, self.table.select("code", *columns), ["code"]
        ).drop("code")


@dataclass(frozen=True)
class EncodedBaskets:
    """Checkpointed baskets with ``codes`` in place of ``items``, including empty baskets."""

    vocabulary: Vocabulary
    table: MeasuredFrame

    @classmethod
    def of(cls, vocabulary: Vocabulary, df: DataFrame) -> EncodedBaskets:
        """Checkpoint rows that have a ``basket_id`` and distinct ``codes`` in any order."""
        table = checkpoint_and_measure(
            df.withColumn("codes", expr("sort_array(codes, false)")),
            widest="coalesce(max(size(codes)), 0)",
            n_pairs="coalesce(sum(size(codes) * (size(codes) - 1D) / 2), 0)",
        )
        return cls(vocabulary, table)

    @property
    def frame(self) -> DataFrame:
        """The DataFrame of ``basket_id``, ``codes`` and the passthrough columns."""
        return self.table.frame

    @property
    def weighted(self) -> DataFrame:
        """The DataFrame with a ``weight`` column: the number of baskets each row represents."""
        weight_col = self.vocabulary.tally.weight
        if weight_col is None:
            return self.frame.withColumn("weight", expr("1L"))
        return self.frame.withColumnRenamed(weight_col, "weight")

    @property
    def widest(self) -> int:
        """The maximum number of codes in a basket."""
        return self.table.metrics["widest"]

    @property
    def pairs_per_basket(self) -> float:
        """The average number of code pairs per basket."""
        return self.table.metrics["n_pairs"] / max(self.table.rows, 1)

    @property
    def are_wide(self) -> bool:
        """Whether the baskets have enough combinations for deduplication to be worth a shuffle."""
        return self.pairs_per_basket >= _MIN_PAIRS_FOR_SHUFFLE

    @cached_property
    def without_copies(self) -> EncodedBaskets:
        """The result of :meth:`merge_copies` with no ``keep`` columns, cached across passes."""
        return self.merge_copies()

    def merge_copies(self, keep: Sequence[str] = ()) -> EncodedBaskets:
        """Deduplicate the baskets on ``codes`` and ``keep`` if they are wide.

        Duplicates are then enumerated only once. The result's aggregation spec weights each row by
        the number of baskets it represents. Narrow baskets are returned unchanged.
        """
        if not self.are_wide:
            return self
        agg_spec = self.vocabulary.tally
        deduplicated = (
            self.frame.groupBy("codes", *keep)
            .agg(expr("min(basket_id) AS basket_id"), *agg_spec.aggregates())
            .repartition(
                estimate_partitions(self.frame.sparkSession, self.table.bytes),
                "basket_id",
            )
        )
        return EncodedBaskets.of(
            replace(self.vocabulary, tally=AggregationSpec("support", agg_spec.sums)),
            deduplicated,
        )

    def for_all_copies(self, results: DataFrame) -> DataFrame:
        """Join results keyed by deduplicated ``basket_id`` back to every original basket."""
        if self.without_copies is self:
            return results
        deduplicated = self.without_copies.table.select("basket_id", "codes")
        results_by_codes = lookup_join(results, deduplicated, ["basket_id"]).drop(
            "basket_id"
        )
        return lookup_join(
            self.table.select("basket_id", "codes"), results_by_codes, ["codes"]
        ).drop("codes")

    def at_least(self, min_count: int) -> EncodedBaskets:
        """Apply a higher support threshold, keeping codes up to the last one that is still frequent."""
        items = self.vocabulary.table.where(f"support >= {min_count}")
        last_code = checkpoint_and_measure(
            items, last_code="coalesce(max(code), 0)"
        ).metrics["last_code"]
        filtered = self.frame.withColumn(
            "codes", expr(f"filter(codes, code -> code <= {last_code})")
        )
        vocabulary = replace(self.vocabulary, table=items, min_count=min_count)
        return EncodedBaskets(vocabulary, replace(self.table, frame=filtered))

    @cached_property
    def split_giants(self) -> tuple[EncodedBaskets, MeasuredFrame | None, int]:
        """Regular baskets, oversized baskets exploded by ``code``, and the latter's total weight.

        No split is made if the oversized baskets alone have enough weight to make an itemset frequent.
        """
        max_width = max_width_per_task(self.frame.sparkSession, 2)
        agg_spec = self.vocabulary.tally
        if self.widest <= max_width:
            return self, None, 0
        oversized = self.frame.where(f"size(codes) > {max_width}")
        oversized_weight = oversized.agg(*agg_spec.aggregates()).first()["support"]
        if oversized_weight >= self.vocabulary.min_count:
            return self, None, 0
        regular = replace(
            self.table,
            frame=self.frame.where(f"size(codes) <= {max_width}"),
            metrics={**self.table.metrics, "widest": max_width},
        )
        with_ids = oversized.withColumn("basket_id", monotonically_increasing_id())
        exploded = with_ids.select(
            "basket_id", *agg_spec.inputs, explode("codes").alias("code")
        )
        return (
            EncodedBaskets(self.vocabulary, regular),
            checkpoint_and_measure(exploded),
            oversized_weight,
        )


def count_items(
    baskets: DataFrame,
    by: Sequence[str] = (),
    agg_spec: AggregationSpec = COUNT_BASKETS,
    distinct: bool = True,
) -> MeasuredFrame:
    """Compute per-item aggregates and count the baskets in a single scan.

    Each basket contributes to ``opened`` in exactly one row; empty baskets use a null-item row.
    The total is the ``n_baskets`` metric. With ``distinct=False``, repeats within a basket count.
    """
    weight_sql = f"`{agg_spec.weight}`" if agg_spec.weight else "1L"
    return checkpoint_and_measure(
        baskets.select(
            *by,
            *agg_spec.inputs,
            expr(EXPLODE_DISTINCT_ITEMS_SQL if distinct else EXPLODE_OCCURRENCES_SQL),
        )
        .groupBy(*by, "item")
        .agg(
            *agg_spec.aggregates(),
            expr(f"sum(if({IS_FIRST_BASKET_ROW_SQL}, {weight_sql}, 0L)) AS opened"),
        ),
        n_baskets="coalesce(sum(opened), 0)",
    )


def build_vocabulary(
    baskets: DataFrame,
    threshold: Threshold,
    by: Sequence[str] = (),
    agg_spec: AggregationSpec = COUNT_BASKETS,
) -> Vocabulary:
    """Count the items and assign a code to each frequent item."""
    counts = count_items(baskets, by, agg_spec)
    n_baskets = counts.metrics["n_baskets"]
    if not by:
        return build_vocabulary_from_counts(
            counts, n_baskets, threshold.count(n_baskets), agg_spec
        )

    group_sizes = counts.frame.groupBy(*by).agg(F.sum("opened").alias("n_baskets"))
    group_thresholds = group_sizes.withColumn(
        "min_count", threshold.column(col("n_baskets"))
    )
    with_thresholds = lookup_join(counts.frame.drop("opened"), group_thresholds, by)
    frequent = with_thresholds.where("item IS NOT NULL AND support >= min_count")
    table = _assign_codes(frequent, [*_support_sort_keys(), *by])
    return Vocabulary(table, n_baskets, threshold.min_count, tuple(by), agg_spec)


def encode_baskets(
    baskets: DataFrame, threshold: Threshold, keep: Sequence[str] = ()
) -> EncodedBaskets:
    """Build a vocabulary from the baskets and encode them, passing through the ``keep`` columns."""
    return build_vocabulary(baskets, threshold).encode(baskets, keep)


def encode_from_counts(
    baskets: DataFrame, counts: DataFrame, threshold: Threshold
) -> EncodedBaskets:
    """Encode baskets using the precomputed ``item, support`` rows that meet the threshold.

    The threshold depends on the basket count. To avoid a second scan, baskets are counted during
    encoding, and codes below the resulting threshold are dropped afterwards.
    """
    measured_counts = checkpoint_and_measure(counts, lowest="min(support)")
    encoded = build_vocabulary_from_counts(
        measured_counts, 0, threshold.min_count
    ).encode(baskets)
    n_baskets = encoded.table.rows
    items = encoded.vocabulary.table
    min_count = threshold.count(n_baskets)
    if measured_counts.rows and measured_counts.metrics["lowest"] < min_count:
        encoded = encoded.at_least(min_count)
        items = checkpoint_and_measure(encoded.vocabulary.table.frame)
    vocabulary = Vocabulary(items, n_baskets, min_count)
    return EncodedBaskets(vocabulary, encoded.table)


def build_vocabulary_from_counts(
    counts: DataFrame | MeasuredFrame,
    n_baskets: int,
    min_count: int,
    agg_spec: AggregationSpec = COUNT_BASKETS,
    order: SortKeys | None = None,
) -> Vocabulary:
    """Build a vocabulary from the precomputed ``item, support`` rows that meet ``min_count``.

    ``order`` overrides the default code order of descending support.
    """
    frequent = checkpoint_and_measure(counts).where(
        f"item IS NOT NULL AND support >= {min_count}"
    )
    table = _assign_codes(
        frequent.select("item", *agg_spec.outputs), order or _support_sort_keys()
    )
    return Vocabulary(table, n_baskets, min_count, tally=agg_spec)


def _support_sort_keys() -> SortKeys:
    return [desc("support"), "item"]


def _assign_codes(counts: DataFrame | MeasuredFrame, order: SortKeys) -> MeasuredFrame:
    return checkpoint_and_measure(
        rank_rows(counts, order, name="code").withColumn("code", expr("int(code)"))
    )
