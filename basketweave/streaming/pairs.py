"""Streaming jobs that track item pairs in transaction lines."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from basketweave.functions.times import epoch_micros, duration_to_micros
from basketweave.operators.baskets import tokenize
from basketweave.operators.combinations import combinations, use_items_as_codes
from basketweave.plans.measured import MeasuredFrame, checkpoint_and_measure
from basketweave.sources.stored import BatchId, StoredTable
from basketweave.streaming.job import StreamJob

_PAIR_COLUMNS = ("item_a", "item_b")


class DecayedPairs(StreamJob):
    """Maintain a trend ``score`` per pair, where a line's weight halves every ``half_life``.

    Ages are relative to the latest event time in the stream. Each score is stored with its as-of
    time and only decays forward, so no weight exceeds 1 and nothing overflows, however long the
    stream runs. The result contains the pairs that occur in at least ``min_count`` lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        time_col: str,
        half_life: timedelta,
        min_count: int,
    ):
        super().__init__(spark, folder)
        self._time_col = time_col
        self._half_life = duration_to_micros(half_life)
        self._min_count = min_count

    def process(self, batch: DataFrame, batch_id: BatchId) -> None:
        timestamped = batch.select("line", epoch_micros(self._time_col).alias("as_of"))
        baskets = _baskets(timestamped.where("as_of IS NOT NULL"), latest="max(as_of)")
        event_times = (baskets.metrics["latest"], self._clock())
        max_event_time = max(
            (time for time in event_times if time is not None), default=None
        )
        pairs = _generate_pairs(baskets).selectExpr(
            *_PAIR_COLUMNS, "1L AS support", "1D AS score", "as_of"
        )
        self._scores(max_event_time).merge(batch_id, pairs, clock=max_event_time)

    def result(self) -> DataFrame:
        scores = self._scores(self._clock()).read()
        return scores.where(f"support >= {self._min_count}").drop("as_of")

    def _clock(self) -> int | None:
        return self._table("scores").notes().get("clock")

    def _scores(self, max_event_time: int | None) -> StoredTable:
        """Return the scores table, which decays scores to ``max_event_time`` when aggregating."""
        as_of_sql = f"{max_event_time or 0}L"

        def aggregate_scores(scores: DataFrame) -> DataFrame:
            return scores.groupBy(*_PAIR_COLUMNS).agg(
                expr("sum(support) AS support"),
                expr(
                    f"sum(score * pow(0.5D, ({as_of_sql} - as_of) / {self._half_life})) AS score"
                ),
                expr(f"{as_of_sql} AS as_of"),
            )

        return self._table("scores", aggregate_scores)


class HeavyHitterPairs(StreamJob):
    """Find frequent pairs in an unbounded stream by lossy counting (Manku and Motwani, 2002).

    Each counter is decremented once per ``1 / error`` lines and evicted at 0, so only recurring
    pairs are stored. With ``N`` lines, ``estimate`` is at most ``error * N`` below the support.
    Every pair that meets ``min_support`` is reported, and none below ``min_support - error``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_support: float, error: float
    ):
        if not 0 < error < min_support <= 1:
            raise ValueError(
                f"need 0 < error < min_support <= 1, not {error} and {min_support}"
            )
        super().__init__(spark, folder)
        self._min_support = min_support
        self._error = error
        self.counters = self._table("counters")

    def process(self, batch: DataFrame, batch_id: BatchId) -> None:
        baskets = _baskets(batch.select("line"))
        counters = _generate_pairs(baskets).selectExpr(
            *_PAIR_COLUMNS, "1L AS estimate", "1L AS credit"
        )
        if self.counters.exists():
            counters = counters.unionByName(self.counters.read())
        n_previous_lines = self.counters.notes().get("n_lines", 0)
        n_lines = n_previous_lines + baskets.rows
        decrement = self._total_toll(n_lines) - self._total_toll(n_previous_lines)
        counters = counters.groupBy(*_PAIR_COLUMNS).agg(
            expr("sum(estimate) AS estimate"),
            expr(f"sum(credit) - {decrement} AS credit"),
        )
        self.counters.replace(batch_id, counters.where("credit > 0"), n_lines=n_lines)

    def result(self) -> DataFrame:
        counters = self.counters.read()
        n_lines = self.counters.notes()["n_lines"]
        upper_bound = col("credit") + self._total_toll(n_lines)
        return counters.where(upper_bound >= self._min_support * n_lines).drop("credit")

    def _total_toll(self, n_lines: int) -> int:
        return math.floor(self._error * n_lines)


def _baskets(lines: DataFrame, **metrics: str) -> MeasuredFrame:
    baskets = use_items_as_codes(tokenize(lines))
    return checkpoint_and_measure(
        baskets, widest="coalesce(max(size(codes)), 0)", **metrics
    )


def _generate_pairs(baskets: MeasuredFrame) -> DataFrame:
    pairs = combinations(baskets.frame, 2, baskets.metrics["widest"])
    return pairs.withColumnsRenamed({"item_1": "item_a", "item_2": "item_b"})
