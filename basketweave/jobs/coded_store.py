"""Incremental storage of integer-encoded baskets, backed by an append-only item dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from basketweave.operators.baskets import reassemble_baskets, explode_baskets
from basketweave.operators.vocabulary import count_items
from basketweave.plans.joins import lookup_join
from basketweave.plans.measured import MeasuredFrame, checkpoint_and_measure
from basketweave.plans.ranking import rank_rows
from basketweave.sources.stored import BatchId, StoredTable


class EncodedBasketStore:
    """Maintains the tables ``item, code, since`` and ``basket_id, loaded_on, codes, n_new``.

    A load is all baskets with the same ``loaded_on`` date. Codes are consecutive from 1, ordered by
    the item's first load, then by descending support in that load, then by item, so they do not
    depend on how loads are batched. ``n_new`` counts the items not seen in any earlier load.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.dictionary = StoredTable(spark, f"{folder}/dictionary")
        self.baskets = StoredTable(spark, f"{folder}/baskets")

    def load(self, baskets: DataFrame, batch_id: BatchId) -> None:
        """Append complete loads of ``basket_id, items, loaded_on``, all newer than any stored load.

        Idempotent per ``batch_id``. The dictionary is committed first, so a batch that fails
        between the two commits reuses its codes on retry.
        """
        if self.baskets.has_batch(batch_id):
            return
        counts = count_items(baskets, by=["loaded_on"])
        first_seen = checkpoint_and_measure(
            counts.gathered.where("item IS NOT NULL")
            .groupBy("item")
            .agg(
                expr("min(loaded_on) AS since"),
                expr("min_by(support, loaded_on) AS support"),
            )
        )
        if not self.dictionary.has_batch(batch_id):
            self._extend(first_seen, batch_id, self._last_day_after(counts))

        keys = ["basket_id", "loaded_on"]
        encoded_items = lookup_join(
            explode_baskets(baskets, *keys), self._entries(first_seen), ["item"], "left"
        )
        codes = expr("sort_array(collect_set(code)) AS codes")
        n_new = expr(
            "bigint(size(collect_set(if(since = loaded_on, code, NULL)))) AS n_new"
        )
        self.baskets.append(
            batch_id, reassemble_baskets(encoded_items, keys, codes, n_new)
        )

    def _entries(self, items: MeasuredFrame) -> DataFrame:
        """Return the entries for a batch's items, which stay small as the dictionary grows."""
        return lookup_join(
            self.dictionary.read(), items.select("item"), ["item"], "left_semi"
        )

    def _extend(
        self, items: MeasuredFrame, batch_id: BatchId, last_day: int | None
    ) -> None:
        n_codes = self.dictionary.notes().get("n_codes", 0)
        if n_codes:
            items = checkpoint_and_measure(
                lookup_join(items, self._entries(items), ["item"], "left_anti")
            )
        ranked = rank_rows(items, ["since", desc("support"), "item"])
        entries = ranked.selectExpr("item", f"rank + {n_codes} AS code", "since")
        self.dictionary.append(
            batch_id, entries, n_codes=n_codes + items.rows, last_day=last_day
        )

    def _last_day_after(self, counts: MeasuredFrame) -> int | None:
        """Return the new load-date high-water mark, rejecting loads that would break code order."""
        high_water_mark = self.dictionary.notes().get("last_day")
        date_metrics = checkpoint_and_measure(
            counts,
            first_day="min(unix_date(loaded_on))",
            last_day="max(unix_date(loaded_on))",
            undated="count_if(loaded_on IS NULL)",
        ).metrics
        if date_metrics["undated"]:
            raise ValueError("every basket needs a loaded_on date")
        if date_metrics["last_day"] is None:
            return high_water_mark
        if high_water_mark is not None and date_metrics["first_day"] <= high_water_mark:
            raise ValueError(
                "a batch must hold only loads that are later than all stored ones"
            )
        return date_metrics["last_day"]
