"""Streaming jobs that group transaction lines into sliding windows and sessions by event time."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, to_date

from basketweave.operators import sessions
from basketweave.operators.baskets import tokenize
from basketweave.operators.sliding import mine_sliding_windows
from basketweave.operators.threshold import Threshold
from basketweave.plans.joins import lookup_join
from basketweave.plans.measured import checkpoint, checkpoint_and_measure
from basketweave.sources.stored import BatchId
from basketweave.sources.tables import create_small_dataframe
from basketweave.streaming.job import StreamJob

_EPOCH = date(1970, 1, 1)


class SlidingItemsets(StreamJob):
    """Maintain frequent itemsets over sliding windows that start at each midnight.

    The result has columns ``window_start, items, support, n_baskets``. Each batch recomputes only
    the windows containing its rows, however old, and reads only the days those windows cover. The
    state stores the baskets themselves, which in long-tailed data are far fewer than their pairs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        time_col: str,
        window_days: int,
        threshold: Threshold,
        max_len: int,
    ):
        super().__init__(spark, folder)
        self._time_col = time_col
        self._window_days = window_days
        self._threshold = threshold
        self._max_len = max_len
        self._baskets = self._table("baskets", part="unix_date(day)")
        self._windows = self._table("windows", part="unix_date(window_start)")

    def process(self, batch: DataFrame, batch_id: BatchId) -> None:
        if self._windows.has_batch(batch_id):
            return
        new_baskets = tokenize(batch).select(
            to_date(self._time_col).alias("day"), "items"
        )
        new_baskets = new_baskets.where("day IS NOT NULL")
        self._baskets.merge(batch_id, new_baskets)

        offsets = range(self._window_days)
        starts = {
            day - offset
            for day in self._baskets.parts_of(new_baskets)
            for offset in offsets
        }
        baskets = self._baskets.read(
            {start + offset for start in starts for offset in offsets}
        )
        start_dates = ([_EPOCH + timedelta(start)] for start in starts)
        affected_windows = create_small_dataframe(
            self.spark, start_dates, "window_start date"
        )
        window_itemsets = mine_sliding_windows(
            baskets,
            self._window_days,
            self._threshold,
            self._max_len,
            windows=affected_windows,
        )
        self._windows.replace(batch_id, window_itemsets, starts)

    def result(self) -> DataFrame:
        return self._windows.read()


class Sessions(StreamJob):
    """Sessionize each owner's transaction lines, splitting on inactivity longer than ``gap``.

    After every batch, the ``items`` table lists each session's distinct items for mining. A batch
    reads only its owners' buckets, recomputes only their sessions near its event times, and stores
    the delta: retractions, with a ``sign`` of -1, and new rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        owner_col: str,
        time_col: str,
        gap: timedelta,
        n_buckets: int = 16,
    ):
        super().__init__(spark, folder)
        self._owner_col = owner_col
        self._time_col = time_col
        self._gap = gap
        bucket_expr = f"pmod(xxhash64(owner), {n_buckets})"
        self._sessions = self._table("sessions", _apply_retractions, bucket_expr)
        self.items = self._table("session_items", _apply_retractions, bucket_expr)

    def process(self, batch: DataFrame, batch_id: BatchId) -> None:
        if self._sessions.has_batch(batch_id):
            return
        slotted = sessions.with_time_slots(
            tokenize(batch), self._owner_col, self._time_col, self._gap
        )
        spans = checkpoint_and_measure(sessions.build_slot_spans(slotted))
        items = sessions.explode_slot_items(slotted, spans)
        new_spans = spans.frame.drop("slot")
        old_spans = new_spans.limit(0)
        old_items = items.limit(0)
        if self._sessions.exists():
            old_spans, old_items = self._stored_near(new_spans)

        assigned = checkpoint_and_measure(
            sessions.assign_sessions(old_spans.unionByName(new_spans), self._gap)
        )
        items = sessions.session_items(assigned.frame, old_items.unionByName(items))
        # Commit sessions last, so a retry after a partial failure recomputes the same sessions.
        self.items.merge(batch_id, _compute_delta(old_items, items))
        self._sessions.merge(
            batch_id,
            _compute_delta(old_spans, sessions.merge_session_spans(assigned.frame)),
        )

    def result(self) -> DataFrame:
        """Return ``owner, started_at, ended_at, n_baskets, n_items`` for each session."""
        return sessions.summarise_sessions(self._sessions.read(), self.items.read())

    def _stored_near(self, spans: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the stored sessions that may merge with ``spans``, along with their items."""
        buckets = self._sessions.parts_of(spans)
        candidates = checkpoint_and_measure(
            sessions.filter_spans_within_gap(
                self._sessions.read(buckets), spans, self._gap
            )
        )
        join_keys = ["owner", "started_at"]
        items = lookup_join(
            self.items.read(buckets),
            candidates.select(*join_keys),
            join_keys,
            "left_semi",
        )
        return candidates.frame.drop("sign"), checkpoint(items.drop("sign"))


def _compute_delta(old: DataFrame, new: DataFrame) -> DataFrame:
    signed = old.withColumn("sign", lit(-1)).unionByName(new.withColumn("sign", lit(1)))
    return checkpoint(_apply_retractions(signed))


def _apply_retractions(signed: DataFrame) -> DataFrame:
    """Sum ``sign`` over otherwise identical rows and drop those that net to zero."""
    totals = signed.groupBy(*signed.drop("sign").columns).agg(expr("sum(sign) AS sign"))
    return totals.where("sign != 0")
