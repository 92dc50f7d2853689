"""Intermediate FP-growth tables: item ranks, shards, prefixes and conditional pattern bases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketweave.functions.items import format_items
from basketweave.operators import items, projections
from basketweave.operators.threshold import Threshold
from basketweave.operators.vocabulary import build_vocabulary, encode_baskets
from basketweave.plans.measured import checkpoint_and_measure
from basketweave.plans.workspace import new_folder_path
from basketweave.queries import sql
from basketweave.queries.datasets import (
    CHOSEN_ITEM,
    RECEIPTS,
    RECORDS,
    n_items,
    read_dataset,
)

RECEIPT_THRESHOLD = Threshold(0.002)
RECORD_THRESHOLD = Threshold(0.1)
N_GROUPS = 24

_RANKED_RECEIPTS_CTE = (
    f"{sql.RECEIPTS}, {sql.ranked(sql.share(0.002))}, {sql.grouped(N_GROUPS)}"
)
_RANKED_RECORDS_CTE = f"{sql.RECORDS}, {sql.ranked(sql.share(0.1))}"
_CONDITIONAL_BASES_CTE = """base AS (
    SELECT item, prefix, count(*) AS weight
    FROM (SELECT item, lag(path) OVER (PARTITION BY tid ORDER BY rank) AS prefix FROM ordered)
    WHERE prefix IS NOT NULL GROUP BY ALL
)"""


def _conditional_items_cte(min_support: float) -> str:
    return f"""meeting AS (
    SELECT tid, n, a.item, b.item AS other FROM ordered a JOIN ordered b USING (tid, n)
    WHERE b.rank < a.rank
), companion AS (
    SELECT item, other, count(*) AS support,
           row_number() OVER (PARTITION BY item ORDER BY count(*) DESC, other) AS rank
    FROM meeting GROUP BY item, other, n HAVING count(*) >= {sql.share(min_support)}
)"""


def _order_by_support(baskets: DataFrame, threshold: Threshold) -> DataFrame:
    return items.order_baskets(baskets, build_vocabulary(baskets, threshold).ranked)


def item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign frequent items to 24 groups by rank, to partition mining and estimate its load."""
    vocabulary = build_vocabulary(
        read_dataset(spark, data_dir, RECEIPTS), RECEIPT_THRESHOLD
    )
    return items.assign_item_groups(vocabulary.ranked, N_GROUPS)


ITEM_GROUPS_SQL = f"WITH {_RANKED_RECEIPTS_CTE} SELECT * FROM grouped"


def ordered_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune each receipt to its frequent items, sorted by descending support."""
    ordered = _order_by_support(
        read_dataset(spark, data_dir, RECEIPTS), RECEIPT_THRESHOLD
    )
    return ordered.select(
        col("basket_id").alias("line_id"),
        format_items("items").alias("path"),
        n_items(),
    )


ORDERED_BASKETS_SQL = f"""
WITH {_RANKED_RECEIPTS_CTE}
SELECT tid AS line_id, arg_max(path, depth) AS path, count(*) AS n_items FROM ordered GROUP BY tid
"""


def group_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one shard of receipts per item group, so each can be read and mined independently."""
    receipts = read_dataset(spark, data_dir, RECEIPTS)
    groups = items.assign_item_groups(
        build_vocabulary(receipts, RECEIPT_THRESHOLD).ranked, N_GROUPS
    )
    shards = projections.build_group_projections(receipts, groups)
    shard_dir = new_folder_path(spark, "shards")
    projections.write_shards(shards, shard_dir)
    stored_shards = spark.read.schema(shards.schema).parquet(shard_dir)
    return stored_shards.select(
        col("basket_id").alias("line_id"),
        "gid",
        format_items("items").alias("path"),
        n_items(),
    )


GROUP_PROJECTIONS_SQL = f"""
WITH {_RANKED_RECEIPTS_CTE}
SELECT tid AS line_id, gid, arg_max(path, depth) AS path, max(depth) AS n_items
FROM ordered JOIN grouped USING (item) GROUP BY tid, gid
"""


def group_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the items that meet minimum support within each group's shard."""
    receipts = read_dataset(spark, data_dir, RECEIPTS)
    vocabulary = build_vocabulary(receipts, RECEIPT_THRESHOLD)
    groups = checkpoint_and_measure(
        items.assign_item_groups(vocabulary.ranked, N_GROUPS)
    )
    shards = projections.build_group_projections(receipts, groups)
    return projections.count_group_items(shards, groups, vocabulary.min_count)


GROUP_ITEM_COUNTS_SQL = f"""
WITH {_RANKED_RECEIPTS_CTE},
placed AS (SELECT tid, n, item, gid AS own FROM member JOIN grouped USING (item))
SELECT gid, item, count(*) AS support,
       row_number() OVER (PARTITION BY gid ORDER BY count(*) DESC, own, item) AS rank
FROM (SELECT DISTINCT tid, own AS gid FROM placed) JOIN placed USING (tid) WHERE own <= gid
GROUP BY gid, item, own, n HAVING count(*) >= {sql.share(0.002)}
"""


def prefix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress the dense records into FP-tree prefix counts, with a total for each item."""
    ordered = _order_by_support(
        read_dataset(spark, data_dir, RECORDS), RECORD_THRESHOLD
    )
    return projections.build_prefix_counts(ordered).withColumn(
        "path", format_items("path")
    )


PREFIX_COUNTS_SQL = f"""
WITH {_RANKED_RECORDS_CTE}
SELECT path, item, depth, count(*) AS support,
       (sum(count(*)) OVER (PARTITION BY item))::BIGINT AS item_total
FROM ordered GROUP BY path, item, depth
"""


def conditional_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each frequent item's conditional pattern base: its prefix paths and their counts."""
    ordered = _order_by_support(
        read_dataset(spark, data_dir, RECEIPTS), RECEIPT_THRESHOLD
    )
    return projections.build_conditional_bases(ordered).withColumn(
        "prefix", format_items("prefix")
    )


CONDITIONAL_BASES_SQL = (
    f"WITH {_RANKED_RECEIPTS_CTE}, {_CONDITIONAL_BASES_CTE} SELECT * FROM base"
)


def conditional_bases_containing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conditional pattern base rows with ``CHOSEN_ITEM`` as the item or in the prefix."""
    ordered = _order_by_support(
        read_dataset(spark, data_dir, RECEIPTS), RECEIPT_THRESHOLD
    )
    return projections.build_conditional_bases(ordered, CHOSEN_ITEM).withColumn(
        "prefix", format_items("prefix")
    )


CONDITIONAL_BASES_CONTAINING_SQL = f"""
WITH {_RANKED_RECEIPTS_CTE}, {_CONDITIONAL_BASES_CTE}
SELECT * FROM base WHERE list_contains(string_split(prefix || ' ' || item, ' '), '{CHOSEN_ITEM}')
"""


def conditional_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the frequent items in each item's conditional pattern base."""
    encoded = encode_baskets(read_dataset(spark, data_dir, RECEIPTS), RECEIPT_THRESHOLD)
    return projections.count_conditional_items(encoded)


CONDITIONAL_ITEM_COUNTS_SQL = f"""
WITH {_RANKED_RECEIPTS_CTE}, {_conditional_items_cte(0.002)}
SELECT * FROM companion
"""


def conditional_prefix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prefixes in each trait's conditional FP-tree, with items re-ranked for that trait."""
    records = read_dataset(spark, data_dir, RECORDS)
    encoded = encode_baskets(records, RECORD_THRESHOLD)
    bases = projections.build_conditional_bases(
        items.order_baskets(records, encoded.vocabulary.ranked)
    )
    trees = projections.conditional_prefix_counts(
        bases, projections.count_conditional_items(encoded)
    )
    return trees.withColumn("path", format_items("path"))


CONDITIONAL_PREFIX_COUNTS_SQL = f"""
WITH {_RANKED_RECORDS_CTE}, {_conditional_items_cte(0.1)}
SELECT item, path, depth, count(*) AS support
FROM (SELECT item, string_agg(other, ' ') OVER so_far AS path, row_number() OVER so_far AS depth
      FROM meeting JOIN companion USING (item, other)
      WINDOW so_far AS (PARTITION BY tid, item ORDER BY rank))
GROUP BY ALL
"""
