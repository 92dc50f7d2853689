"""Streaming job that aggregates individual scan events into baskets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit

from basketweave.jobs.output import split_valid_invalid
from basketweave.jobs.scans import scan_checks
from basketweave.plans.concurrency import run_concurrently
from basketweave.plans.measured import checkpoint
from basketweave.sources.stored import BatchId
from basketweave.streaming.job import StreamJob

# Id ranges wrap around at this limit, which bounds the number of partitions.
_MAX_ID_RANGES = 1024


class ScanBaskets(StreamJob):
    """Aggregate scans into one row per basket: ``basket_id, items, n_scans, opened_at, closed_at``.

    The input stream has columns ``scan_id, basket_id, item, scanned_at, received_at``. Redelivered
    scans are deduplicated. Invalid scans, and those received more than ``max_delay`` after
    ``scanned_at``, go to the ``quarantine`` table. Seen ids are partitioned into ranges of
    ``ids_per_range``, and a batch reads only the partitions that cover its ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: timedelta,
        ids_per_range: int = 1 << 26,
    ):
        super().__init__(spark, folder)
        self._max_delay = max_delay
        self._baskets = self._table("baskets", self._combine)
        id_range_expr = f"pmod(scan_id div {ids_per_range}, {_MAX_ID_RANGES})"
        self._seen = self._table("seen", part=id_range_expr)
        self.quarantine = self._table("quarantine")

    def process(self, batch: DataFrame, batch_id: BatchId) -> None:
        if self._seen.has_batch(batch_id):
            return
        new_scans = checkpoint(self._unseen(batch).distinct())
        checks = {
            **scan_checks(),
            "scanned_at is null": isnull("scanned_at"),
            "received late": col("received_at")
            > col("scanned_at") + lit(self._max_delay),
        }
        valid_scans, invalid_scans = split_valid_invalid(new_scans, checks)
        partial_baskets = valid_scans.selectExpr(
            "basket_id",
            "array(item) AS items",
            "1L AS n_scans",
            "scanned_at AS opened_at",
            "scanned_at AS closed_at",
        )
        run_concurrently(
            self.spark,
            lambda: self._baskets.merge(batch_id, partial_baskets),
            lambda: self.quarantine.append(batch_id, invalid_scans),
        )
        # Commit the ids last, so a retry after a partial failure treats the same scans as new.
        self._seen.merge(batch_id, new_scans.select("scan_id"))

    def result(self) -> DataFrame:
        return self._baskets.read()

    def _unseen(self, batch: DataFrame) -> DataFrame:
        if not self._seen.exists():
            return batch
        return batch.join(
            self._seen.read(self._seen.parts_of(batch)), "scan_id", "left_anti"
        )

    @staticmethod
    def _combine(partial_baskets: DataFrame) -> DataFrame:
        return (
            partial_baskets.selectExpr("*", "posexplode(items) AS (index, item)")
            .groupBy("basket_id")
            .agg(
                expr("sort_array(collect_set(item)) AS items"),
                expr("sum(if(index = 0, n_scans, 0)) AS n_scans"),
                expr("min(opened_at) AS opened_at"),
                expr("max(closed_at) AS closed_at"),
            )
        )
