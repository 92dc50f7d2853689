"""Streaming jobs that aggregate receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, monotonically_increasing_id, to_date

from basketweave.jobs.corrections import ItemsetStore
from basketweave.operators.baskets import tokenize
from basketweave.operators.containment import SetIndex, encode_itemsets
from basketweave.operators.items import item_counts
from basketweave.operators.threshold import Threshold
from basketweave.plans.joins import lookup_join
from basketweave.plans.measured import checkpoint
from basketweave.sources.stored import BatchId
from basketweave.streaming.job import StreamJob


class StoreItemCounts(StreamJob):
    """Maintain running ``support, occurrences, last_sold_at`` per ``store_id`` and ``item``.

    The input stream has columns ``store_id, sold_at, line``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = self._table("counts", self._combine)

    def process(self, batch: DataFrame, batch_id: BatchId) -> None:
        last_sold_at = expr("max(sold_at) AS last_sold_at")
        self._counts.merge(
            batch_id, item_counts(tokenize(batch), last_sold_at, by=["store_id"])
        )

    def result(self) -> DataFrame:
        return self._counts.read()

    @staticmethod
    def _combine(counts: DataFrame) -> DataFrame:
        return counts.groupBy("store_id", "item").agg(
            expr("sum(support) AS support"),
            expr("sum(occurrences) AS occurrences"),
            expr("max(last_sold_at) AS last_sold_at"),
        )


class RunningItemsets(StreamJob):
    """Maintain the exact frequent itemsets of all transaction lines read from a text stream.

    The full history is retained, since any itemset may become frequent later. It is rescanned only
    when :mod:`basketweave.operators.incremental` can no longer rule that out.
    """

    def __init__(
        self, spark: SparkSession, folder: str, threshold: Threshold, max_len: int
    ):
        super().__init__(spark, folder)
        self._history = self._table("history")
        self._itemsets = ItemsetStore(spark, folder, threshold, max_len)

    def process(self, batch: DataFrame, batch_id: BatchId) -> None:
        self._history.append(batch_id, batch)
        # Ids assigned directly after a file scan are stable across retries.
        history = self._history.read().withColumn(
            "basket_id", monotonically_increasing_id()
        )
        added = tokenize(batch, "value").withColumn("sign", lit(1))
        self._itemsets.update(added, tokenize(history, "value"), batch_id)

    def result(self) -> DataFrame:
        return self._itemsets.frequent.read()


class WatchSetHits(StreamJob):
    """Count the receipts containing each watched itemset per day: ``watch_id, sold_on, n_hits``.

    The input stream has columns ``store_id, sold_at, line``. ``watches`` has columns
    ``watch_id, store_id, items``, where a null ``store_id`` matches all stores.
    """

    def __init__(self, spark: SparkSession, folder: str, watches: DataFrame):
        super().__init__(spark, folder)
        self._hits = self._table("hits", self._combine)
        encoded = encode_itemsets(watches)
        self._vocabulary = encoded.vocabulary
        # Wrap store_id in a struct for a null-safe join key, since null means "all stores".
        scoped = encoded.table.gathered.selectExpr(
            "watch_id", "struct(store_id) AS scope", "codes"
        )
        self._index = SetIndex(scoped.select("scope", "codes").distinct(), by=["scope"])
        indexed_watches = lookup_join(scoped, self._index.sets, ["scope", "codes"])
        self._watches = checkpoint(indexed_watches.select("watch_id", "set_id"))

    def process(self, batch: DataFrame, batch_id: BatchId) -> None:
        receipts = tokenize(batch.where("sold_at IS NOT NULL"))
        encoded = self._vocabulary.encode(
            receipts.withColumn("sold_on", to_date("sold_at")),
            keep=["store_id", "sold_on"],
        )
        store_ids_expr = "explode(array_distinct(array(store_id, NULL))) AS store_id"
        baskets = encoded.frame.selectExpr(
            "sold_on", "codes", store_ids_expr
        ).selectExpr("sold_on", "codes", "struct(store_id) AS scope")
        hits = (
            self._index.matches(baskets, encoded.widest)
            .groupBy("set_id", "sold_on")
            .count()
        )
        watch_hits = lookup_join(self._watches, hits, ["set_id"])
        self._hits.merge(
            batch_id, watch_hits.selectExpr("watch_id", "sold_on", "count AS n_hits")
        )

    def result(self) -> DataFrame:
        return self._hits.read()

    @staticmethod
    def _combine(hits: DataFrame) -> DataFrame:
        return hits.groupBy("watch_id", "sold_on").agg(expr("sum(n_hits) AS n_hits"))
