"""Bitmap-based itemset matching for dense baskets, where a join would produce too many rows.

Each task builds one bitmap per item from its baskets. The bitwise AND of an itemset's bitmaps
identifies the baskets that contain it, so one instruction replaces 64 joined rows. Tasks emit
only nonzero partial aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import IntegralType

from basketweave.operators import blocks
from basketweave.operators.blocks import (
    BitmapBlock,
    as_column,
    to_padded_matrix,
    iter_blocks,
)
from basketweave.operators.vocabulary import EncodedBaskets
from basketweave.plans.joins import lookup_join
from basketweave.plans.limits import BROADCAST_BYTES, TASK_BYTES, estimate_partitions
from basketweave.plans.measured import MeasuredFrame, checkpoint, checkpoint_and_measure

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(blocks)

# Limit the vocabulary size, since each block allocates a bitmap for every item, even absent ones.
_MAX_ITEMS = 4096
# Minimum number and fraction of itemsets the average basket must match for bitmaps to be faster.
_MIN_MATCHES_PER_BASKET = 16
_MIN_MATCH_RATE = 1 / 1024


def should_use_bitmaps(
    baskets: EncodedBaskets, n_itemsets: int, matches_per_basket: float
) -> bool:
    """Return whether bitmaps should outperform a join for this itemset count and match rate."""
    return (
        baskets.vocabulary.table.rows <= _MAX_ITEMS
        and matches_per_basket
        >= max(_MIN_MATCHES_PER_BASKET, _MIN_MATCH_RATE * n_itemsets)
        and has_integer_measures(baskets)
    )


def is_dense(baskets: EncodedBaskets) -> bool:
    """Return whether baskets are dense enough to use bitmaps for all vocabulary item pairs."""
    return should_use_bitmaps(
        baskets, math.comb(baskets.vocabulary.table.rows, 2), baskets.pairs_per_basket
    )


def has_integer_measures(baskets: EncodedBaskets) -> bool:
    """Return whether all measure columns are integers, which bitmaps can sum exactly."""
    schema = baskets.frame.schema
    columns = baskets.vocabulary.tally.inputs
    return all(isinstance(schema[name].dataType, IntegralType) for name in columns)


class SetCounter:
    """Matches distinct encoded itemsets against baskets and can be reused across passes.

    ``n_bytes`` is an upper bound on the itemsets' size. They are broadcast if it is within the
    broadcast limit. Otherwise they are range-partitioned by their codes, and each basket is
    replicated to the ranges containing an itemset that starts with one of its codes.
    """

    def __init__(self, baskets: EncodedBaskets, itemsets: DataFrame, n_bytes: int):
        spark = itemsets.sparkSession
        vocabulary = baskets.vocabulary
        measure_exprs = (
            f"coalesce(bigint(`{name}`), 0) AS `{name}`"
            for name in vocabulary.tally.inputs
        )
        self._vocabulary = vocabulary
        self._rows = baskets.table.select("codes", *measure_exprs)
        self._shipped: Broadcast[pa.ListArray] | None = None
        if n_bytes <= BROADCAST_BYTES.of(spark):
            codes = itemsets.select("codes").toArrow()["codes"].combine_chunks()
            self._shipped = spark.sparkContext.broadcast(codes)
        else:
            self._tiles = _tiles(
                checkpoint_and_measure(itemsets.select("codes")), self._rows
            )

    def tally(self) -> DataFrame:
        """Return ``codes`` and the tally's output columns for itemsets found in any basket."""
        tally = self._vocabulary.tally
        compute_totals = partial(
            BitmapBlock.totals, columns=[tally.weight, *tally.sums]
        )
        return self.add_up(compute_totals, tally.outputs)

    def add_up(
        self,
        compute_metrics: Callable[[BitmapBlock, np.ndarray], np.ndarray],
        metric_names: Sequence[str],
    ) -> DataFrame:
        """Return each itemset's ``codes`` with its metrics summed over all blocks.

        ``compute_metrics`` must return one row per metric name, and only baskets containing an
        itemset may contribute to its metrics. Itemsets with no matching baskets are omitted.
        """
        n_codes = self._vocabulary.table.rows

        def aggregate_partition(
            itemsets: pa.ListArray, batches: Iterable[pa.RecordBatch]
        ) -> pa.RecordBatch:
            matrix = to_padded_matrix(itemsets)
            block_metrics = (
                compute_metrics(block, matrix)
                for block in iter_blocks(batches, n_codes)
                if len(itemsets)
            )
            totals = sum(
                block_metrics, np.zeros((len(metric_names), len(matrix)), np.int64)
            )
            nonzero = np.flatnonzero(totals.any(axis=0))
            columns = [
                itemsets.take(as_column(nonzero)),
                *map(as_column, totals[:, nonzero]),
            ]
            return pa.record_batch(columns, ["codes", *metric_names])

        def aggregate_tile(itemsets: pa.Table, baskets: pa.Table) -> pa.Table:
            return pa.table(
                aggregate_partition(
                    itemsets["set"].combine_chunks(), baskets.to_batches()
                )
            )

        schema = ", ".join(
            ["codes array<int>", *(f"`{name}` long" for name in metric_names)]
        )
        if (itemsets_bc := self._shipped) is None:
            partials = self._tiles.applyInArrow(aggregate_tile, schema)
        else:
            partials = self._rows.frame.mapInArrow(
                lambda batches: iter([aggregate_partition(itemsets_bc.value, batches)]),
                schema,
            )
        return partials.groupBy("codes").agg(
            *(F.sum(name).alias(name) for name in metric_names)
        )


def score_baskets(
    baskets: EncodedBaskets, itemsets: MeasuredFrame, aggregation: str
) -> DataFrame:
    """Aggregate the values of each basket's matching itemsets into ``basket_id, n_sets, score``.

    ``itemsets`` must have ``codes, value`` columns and fit within the broadcast limit.
    """
    n_codes = baskets.vocabulary.table.rows
    itemset_table = itemsets.frame.selectExpr(
        "codes", "double(value) AS value"
    ).toArrow()
    itemsets_bc = itemsets.frame.sparkSession.sparkContext.broadcast(
        (
            to_padded_matrix(itemset_table["codes"].combine_chunks()),
            itemset_table["value"].to_numpy(),
        )
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, n_codes):
            scores = map(as_column, block.scores(*itemsets_bc.value, aggregation))
            columns = [block.baskets["basket_id"], *scores]
            yield pa.record_batch(columns, ["basket_id", "n_sets", "score"])

    df = baskets.frame.select("basket_id", "codes")
    schema = df.schema[:1].add("n_sets", "long").add("score", "double")
    scored = df.mapInArrow(score_partition, schema)
    return scored.withColumn("score", expr("if(n_sets > 0, score, NULL)"))


def _tiles(itemsets: MeasuredFrame, baskets: MeasuredFrame) -> PandasCogroupedOps:
    """Cogroup each itemset range with each hash bucket of its baskets, both sized for one task."""
    spark = itemsets.frame.sparkSession
    n_ranges = estimate_partitions(spark, itemsets.bytes)
    n_buckets = 1 + baskets.bytes // TASK_BYTES.of(spark)
    partitioned = itemsets.frame.repartitionByRange(n_ranges, "codes")
    ranges = checkpoint(partitioned.withColumn("_range", spark_partition_id()))
    # The ranges are sorted, so this lookup has at most one row per code plus one per range.
    range_lookup = (
        ranges.groupBy("_range")
        .agg(expr("min(codes[0]) AS _lowest"), expr("max(codes[0]) AS _highest"))
        .selectExpr(
            "_range", "_highest", "explode(sequence(_lowest, _highest)) AS _code"
        )
    )
    bucket = pmod(xxhash64(monotonically_increasing_id()), n_buckets).alias("_stripe")
    exploded = baskets.frame.select("*", bucket).selectExpr(
        "*", "posexplode(codes) AS (_at, _code)"
    )
    tile_sql = f"_range * {n_buckets}L + _stripe AS _tile"
    routed_baskets = (
        lookup_join(exploded, range_lookup, ["_code"])
        .where("_at = 0 OR get(codes, _at - 1) > _highest")
        .select(*baskets.frame.columns, expr(tile_sql))
    )
    replicated_itemsets = ranges.withColumn(
        "_stripe", expr(f"explode(sequence(0L, {n_buckets - 1}))")
    )
    left, right = (
        side.repartition(n_ranges * n_buckets, "_tile").groupBy("_tile")
        for side in (
            replicated_itemsets.selectExpr("codes AS set", tile_sql),
            routed_baskets,
        )
    )
    return left.cogroup(right)
