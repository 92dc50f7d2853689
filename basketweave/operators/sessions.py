"""Group each owner's baskets into sessions, so that a session can be mined as one basket.

Time is bucketed into slots the length of the maximum gap. An owner's baskets in the same slot always
share a session, so they are pre-aggregated into one *span*: ``owner, started_at, ended_at,
n_baskets``. The number of rows sorted per owner then depends on the time range rather than on the
owner's activity. A session is also a span, so existing sessions can be merged with new spans.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from basketweave.functions.times import epoch_micros, duration_to_micros
from basketweave.plans.joins import lookup_join
from basketweave.plans.measured import MeasuredFrame


def with_time_slots(
    baskets: DataFrame, owner_col: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Return baskets as ``owner, time, slot, items``, dropping rows with a null owner or time."""
    gap_micros = duration_to_micros(gap)
    valid_baskets = baskets.dropna(subset=[owner_col, time_col]).select(
        col(owner_col).alias("owner"),
        col(time_col).alias("time"),
        epoch_micros(time_col).alias("micros"),
        "items",
    )
    slot_sql = f"(micros - pmod(micros, {gap_micros})) div {gap_micros} AS slot"
    return valid_baskets.selectExpr("owner", "time", slot_sql, "items")


def build_slot_spans(slotted_baskets: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`with_time_slots` into one span per owner and ``slot``."""
    return slotted_baskets.groupBy("owner", "slot").agg(
        expr("min(time) AS started_at"),
        expr("max(time) AS ended_at"),
        expr("count(*) AS n_baskets"),
    )


def explode_slot_items(slotted_baskets: DataFrame, spans: MeasuredFrame) -> DataFrame:
    """Return ``owner, started_at, item`` rows for :func:`build_slot_spans`, keeping duplicates."""
    span_baskets = lookup_join(
        slotted_baskets, spans.select("owner", "slot", "started_at"), ["owner", "slot"]
    )
    return span_baskets.selectExpr(
        "owner", "started_at", "explode_outer(items) AS item"
    ).dropna()


def filter_spans_within_gap(
    spans: DataFrame, reference_spans: DataFrame, gap: timedelta
) -> DataFrame:
    """Keep spans within ``gap`` of the time range covered by their owner's ``reference_spans``."""
    time_ranges = reference_spans.groupBy("owner").agg(
        (F.min(epoch_micros("started_at")) - duration_to_micros(gap)).alias("earliest"),
        (F.max(epoch_micros("ended_at")) + duration_to_micros(gap)).alias("latest"),
    )
    return (
        lookup_join(spans, time_ranges, ["owner"])
        .where(epoch_micros("ended_at") >= col("earliest"))
        .where(epoch_micros("started_at") <= col("latest"))
        .drop("earliest", "latest")
    )


def assign_sessions(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Add ``session``, the start time of each span's session. Spans may overlap."""
    owner_window = Window.partitionBy("owner").orderBy("started_at")
    preceding_window = owner_window.rowsBetween(Window.unboundedPreceding, -1)
    idle_micros = epoch_micros("started_at") - F.max(epoch_micros("ended_at")).over(
        preceding_window
    )
    session_start = when(
        idle_micros.isNull() | (idle_micros > duration_to_micros(gap)),
        col("started_at"),
    )
    with_session_starts = spans.withColumn("session", session_start)
    return with_session_starts.withColumn(
        "session", F.max("session").over(owner_window)
    )


def merge_session_spans(assigned_spans: DataFrame) -> DataFrame:
    """Merge the output of :func:`assign_sessions` into one span per session."""
    return assigned_spans.groupBy("owner", expr("session AS started_at")).agg(
        expr("max(ended_at) AS ended_at"), expr("sum(n_baskets) AS n_baskets")
    )


def session_items(assigned_spans: DataFrame, span_items: DataFrame) -> DataFrame:
    """Map span items to their sessions and deduplicate them.

    Returns one row per session and item, since a session's items might not fit in a single row.
    """
    sessions = assigned_spans.select("owner", "started_at", "session")
    items_with_session = lookup_join(span_items, sessions, ["owner", "started_at"])
    return items_with_session.selectExpr(
        "owner", "session AS started_at", "item"
    ).distinct()


def summarise_sessions(spans: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``n_items``, counted from :func:`session_items`, to :func:`merge_session_spans` rows."""
    return (
        spans.unionByName(items, allowMissingColumns=True)
        .groupBy("owner", "started_at")
        .agg(
            expr("max(ended_at) AS ended_at"),
            expr("sum(n_baskets) AS n_baskets"),
            expr("count(item) AS n_items"),
        )
    )
