"""Incrementally maintained item counts per sales date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull

from basketweave.jobs.output import split_valid_invalid
from basketweave.operators.baskets import EXPLODE_DISTINCT_ITEMS_SQL, tokenize
from basketweave.plans.concurrency import run_concurrently
from basketweave.sources.stored import BatchId, StoredTable


class DailyItemCounts:
    """Maintains ``sold_on, item, support, last_loaded_at``. Late data updates its sales date."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.counts = StoredTable(spark, f"{folder}/counts", _combine)
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")

    def load(self, receipts: DataFrame, batch_id: BatchId) -> None:
        """Merge ``line, sold_at, loaded_at`` rows into the counts. Idempotent per ``batch_id``."""
        valid, invalid = split_valid_invalid(
            receipts, {"sold_at is null": isnull("sold_at")}
        )
        sales = (
            tokenize(valid)
            .selectExpr(
                "to_date(sold_at) AS sold_on", "loaded_at", EXPLODE_DISTINCT_ITEMS_SQL
            )
            .where("item IS NOT NULL")
            .selectExpr(
                "sold_on", "item", "1L AS support", "loaded_at AS last_loaded_at"
            )
        )
        run_concurrently(
            self._spark,
            lambda: self.counts.merge(batch_id, sales),
            lambda: self.quarantine.append(batch_id, invalid),
        )


def _combine(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sold_on", "item").agg(
        expr("sum(support) AS support"), expr("max(last_loaded_at) AS last_loaded_at")
    )
