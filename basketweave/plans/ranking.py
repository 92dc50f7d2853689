"""Sorting, ranking and running totals that keep the data per task bounded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from basketweave.plans.limits import SERIAL_BYTES, estimate_partitions
from basketweave.plans.measured import MeasuredFrame, checkpoint, checkpoint_and_measure

SortKeys = Sequence[Column | str]


def sort_globally(
    table: DataFrame | MeasuredFrame, order: SortKeys, tasks: int = 1
) -> DataFrame:
    """Sort globally into at least ``tasks`` partitions, or more if the table size requires it."""
    table = checkpoint_and_measure(table)
    if not table.fits(SERIAL_BYTES):
        tasks = max(tasks, estimate_partitions(table.frame.sparkSession, table.bytes))
    if tasks == 1:
        return table.frame.coalesce(1).sortWithinPartitions(*order)
    return table.frame.repartitionByRange(tasks, *order).sortWithinPartitions(*order)


def rank_rows(
    table: DataFrame | MeasuredFrame,
    order: SortKeys,
    by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Add a 1-based row number within each ``by`` group. ``order`` should break all ties."""
    return with_running_total(table, lit(1), order, by, name)


def with_running_total(
    table: DataFrame | MeasuredFrame,
    value: Column,
    order: SortKeys,
    by: Sequence[str] = (),
    name: str = "total",
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each ``by`` group, including the current row.

    A plain window sends a whole group to one task, so it is used only for tables that fit in one.
    Larger tables are range-partitioned. Each partition is summed independently, then offset by the
    group's total from preceding partitions.
    """
    table = checkpoint_and_measure(table)

    def running_total_over(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    # A struct makes the join key null-safe and also works when there are no grouping columns.
    group_key = struct(lit(0).alias("_all"), *by)
    partitioned = sort_globally(table, [*by, *order]).withColumn(
        "_range", spark_partition_id()
    )
    if table.fits(SERIAL_BYTES):
        return partitioned.withColumn(name, running_total_over("_range", *by)).drop(
            "_range"
        )

    partitioned = checkpoint(partitioned.withColumn("_group", group_key))
    offset_window = Window.partitionBy("_group").orderBy("_range")
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            "_group",
            "_range",
            F.sum("_subtotal")
            .over(offset_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_carried"),
        )
        .where("_carried IS NOT NULL")
    )
    # Only a partition's first group can have an offset, so at most one row per partition is broadcast.
    return (
        partitioned.join(broadcast(offsets), ["_group", "_range"], "left")
        .withColumn(
            name, running_total_over("_range", *by) + coalesce("_carried", lit(0))
        )
        .drop("_group", "_range", "_carried")
    )


def top_n_per_group(
    df: DataFrame, n: int, order: SortKeys, by: Sequence[str]
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``rank``.

    Up to the window group limit threshold, Spark applies the limit before the shuffle, so a skewed
    group costs no more than any other. Above it, rows are ranked using range partitioning.
    """
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > group_limit_threshold:
        return rank_rows(df, order, by).where(f"rank <= {n}")
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.where(f"rank <= {n}").withColumn("rank", expr("bigint(rank)"))
