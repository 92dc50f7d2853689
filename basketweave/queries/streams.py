"""Streaming queries, each backfilled from its source table in three batches with a restart in between."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from basketweave.operators.threshold import Threshold
from basketweave.plans.workspace import new_folder_path
from basketweave.queries import sql
from basketweave.queries.datasets import (
    POSTS,
    RECEIPTS,
    itemset,
    format_itemsets,
    read_watch_sets,
)
from basketweave.sources.tables import read_table
from basketweave.streaming.job import replay
from basketweave.streaming.pairs import DecayedPairs, HeavyHitterPairs
from basketweave.streaming.receipts import (
    RunningItemsets,
    StoreItemCounts,
    WatchSetHits,
)
from basketweave.streaming.scans import ScanBaskets
from basketweave.streaming.windows import Sessions, SlidingItemsets

SESSION_GAP = timedelta(minutes=30)


def stream_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running item counts per store over the receipt stream."""
    job = StoreItemCounts(spark, new_folder_path(spark, "item-counts"))
    return replay(read_table(spark, data_dir, RECEIPTS), "line_id", job)


STREAM_ITEM_COUNTS_SQL = f"""
SELECT store_id, item, count(DISTINCT line_id) AS support, count(*) AS occurrences,
       max(sold_at) AS last_sold_at
FROM (SELECT *, unnest({sql.tokens()}) AS item FROM basket_lines) GROUP BY ALL
"""


def stream_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact frequent itemsets over all transaction files ingested from a directory."""
    job = RunningItemsets(
        spark, new_folder_path(spark, "itemsets"), Threshold(0.005), max_len=3
    )
    receipts = read_table(spark, data_dir, RECEIPTS)
    return format_itemsets(replay(receipts, "line_id", job, as_text=True, backlog=8))


STREAM_FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.RECEIPTS}, {sql.mined(sql.share(0.005), 3)}
{sql.FREQUENT_ITEMSETS}
"""


def stream_sliding_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent tags and tag pairs in each seven-day sliding window."""
    threshold = Threshold(0.005, min_count=3)
    job = SlidingItemsets(
        spark, new_folder_path(spark, "windows"), "posted_at", 7, threshold, max_len=2
    )
    windows = replay(read_table(spark, data_dir, POSTS), "post_id", job)
    return windows.select("window_start", itemset(), "support", "n_baskets")


STREAM_SLIDING_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.POSTS}, windowed AS (
    SELECT tid, items, posted_at::DATE - unnest(range(7))::INTEGER AS window_start FROM basket
    WHERE posted_at IS NOT NULL
), {sql.mined(sql.share(0.005, 3), 2, by="window_start", source="windowed")}
SELECT grp AS window_start, itemset, support, n AS n_baskets FROM frequent
"""


def stream_scan_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scan events into baskets, dropping duplicates and events more than an hour late."""
    job = ScanBaskets(
        spark, new_folder_path(spark, "scan-baskets"), max_delay=timedelta(hours=1)
    )
    baskets = replay(read_table(spark, data_dir, "basket_scans"), "received_at", job)
    return baskets.select("basket_id", itemset(), "n_scans", "opened_at", "closed_at")


STREAM_SCAN_BASKETS_SQL = f"""
WITH {sql.SCANS}
SELECT basket_id, string_agg(DISTINCT item, ' ' ORDER BY item) AS itemset, count(*) AS n_scans,
       min(scanned_at) AS opened_at, max(scanned_at) AS closed_at
FROM scan WHERE received_at <= scanned_at + INTERVAL 1 HOUR GROUP BY basket_id
"""


def stream_tag_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's posts so that a session can be mined as one transaction."""
    job = Sessions(
        spark, new_folder_path(spark, "sessions"), "user_id", "posted_at", SESSION_GAP
    )
    sessions = replay(read_table(spark, data_dir, POSTS), "post_id", job)
    return sessions.withColumnsRenamed({"owner": "user_id", "n_baskets": "n_posts"})


STREAM_TAG_SESSIONS_SQL = f"""
WITH {sql.POSTS}, marked AS (
    SELECT *, posted_at <= lag(posted_at) OVER (PARTITION BY user_id ORDER BY posted_at)
                           + INTERVAL 30 MINUTE AS continues
    FROM basket WHERE user_id IS NOT NULL AND posted_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
              OVER (PARTITION BY user_id ORDER BY posted_at) AS session
    FROM marked
)
SELECT user_id, min(posted_at) AS started_at, max(posted_at) AS ended_at, count(*) AS n_posts,
       len(list_distinct(flatten(list(items)))) AS n_items
FROM numbered GROUP BY user_id, session
"""


def stream_watch_set_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts of incoming receipts that contain an itemset watched by their store."""
    job = WatchSetHits(
        spark, new_folder_path(spark, "watch-hits"), read_watch_sets(spark, data_dir)
    )
    return replay(read_table(spark, data_dir, RECEIPTS), "line_id", job)


STREAM_WATCH_SET_HITS_SQL = f"""
WITH {sql.RECEIPTS}, {sql.WATCH_HITS}
SELECT watch_id, sold_at::DATE AS sold_on, count(*) AS n_hits
FROM hit JOIN basket USING (tid) JOIN watch USING (watch_id)
WHERE sold_at IS NOT NULL AND basket.store_id = coalesce(watch.store_id, basket.store_id)
GROUP BY ALL
"""


def stream_decayed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend scores for tag pairs using exponential decay with a seven-day half-life."""
    job_dir = new_folder_path(spark, "trends")
    job = DecayedPairs(
        spark, job_dir, "posted_at", half_life=timedelta(days=7), min_count=3
    )
    return replay(read_table(spark, data_dir, POSTS), "post_id", job)


STREAM_DECAYED_PAIRS_SQL = f"""
WITH {sql.POSTS}, {sql.PAIRS}, aged AS (
    SELECT tid, (epoch_us(max(posted_at) OVER ()) - epoch_us(posted_at)) / 86400e6 AS days
    FROM basket WHERE posted_at IS NOT NULL
)
SELECT item AS item_a, other AS item_b, count(*) AS support, sum(pow(0.5, days / 7)) AS score
FROM meeting JOIN aged USING (tid) WHERE item < other GROUP BY ALL HAVING count(*) >= 3
"""


def stream_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter tag pairs (0.2% support) in an unbounded stream without tracking every pair."""
    job = HeavyHitterPairs(
        spark, new_folder_path(spark, "heavy-pairs"), min_support=0.002, error=0.0005
    )
    return replay(read_table(spark, data_dir, POSTS), "post_id", job)
