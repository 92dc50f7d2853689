"""Queries that preprocess and profile transactions before mining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from basketweave.functions.items import format_items
from basketweave.jobs.scans import export_scans
from basketweave.operators import baskets, items
from basketweave.operators.threshold import Threshold
from basketweave.plans.joins import union_all
from basketweave.plans.workspace import new_folder_path
from basketweave.queries import sql
from basketweave.queries.datasets import (
    ID_COLUMNS,
    POSTS,
    RECEIPTS,
    itemset,
    n_items,
    read_dataset,
)
from basketweave.sources.tables import read_table


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode receipts into one row per item occurrence."""
    occurrences = baskets.explode_items(read_dataset(spark, data_dir, RECEIPTS))
    return occurrences.selectExpr("basket_id AS line_id", "pos", "item", "is_repeat")


TOKENIZE_LINES_SQL = f"""
SELECT line_id, pos, item, pos > min(pos) OVER (PARTITION BY line_id, item) AS is_repeat
FROM (SELECT line_id, generate_subscripts(items, 1) AS pos, unnest(items) AS item
      FROM (SELECT line_id, {sql.tokens()} AS items FROM basket_lines))
"""


def distinct_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and sort each post's tags so that posts can be compared by content."""
    normalized = baskets.normalize_baskets(read_dataset(spark, data_dir, POSTS))
    return normalized.select(col("basket_id").alias("post_id"), itemset(), n_items())


DISTINCT_BASKET_ITEMS_SQL = f"""
WITH {sql.POSTS}
SELECT post_id, coalesce(array_to_string(items, ' '), '') AS itemset, len(items) AS n_items
FROM basket
"""


def collapse_equal_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate receipts with identical items into weighted rows to shrink repeatedly mined input."""
    collapsed = baskets.collapse_baskets(read_dataset(spark, data_dir, RECEIPTS))
    return collapsed.select(itemset(), n_items(), "weight")


COLLAPSE_EQUAL_BASKETS_SQL = f"""
WITH {sql.RECEIPTS}
SELECT coalesce(array_to_string(items, ' '), '') AS itemset, len(items) AS n_items,
       count(*) AS weight
FROM basket GROUP BY items
"""


def export_scans_as_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the self-scan feed as transaction files, rejecting scans the text format can't represent."""
    exported = export_scans(
        read_table(spark, data_dir, "basket_scans"), new_folder_path(spark, "scans")
    )
    return exported.select("basket_id", format_items("items").alias("line"), n_items())


EXPORT_SCANS_AS_BASKETS_SQL = f"""
WITH {sql.SCANS}
SELECT basket_id, string_agg(DISTINCT item, ' ' ORDER BY item) AS line,
       count(DISTINCT item) AS n_items
FROM scan GROUP BY basket_id
"""


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size, vocabulary, basket widths and density of each table of transactions."""
    return union_all(
        baskets.profile_baskets(read_dataset(spark, data_dir, name)).select(
            lit(name).alias("dataset"), "*"
        )
        for name in ID_COLUMNS
    )


DATASET_PROFILE_SQL = " UNION ALL ".join(f"""(
WITH {sql.baskets(name, id_col)}
SELECT '{name}' AS dataset, count(*) AS n_baskets, count(*) FILTER (items = []) AS n_empty,
       coalesce(sum(len({sql.tokens()})), 0)::BIGINT AS n_tokens,
       (SELECT count(DISTINCT item) FROM (SELECT unnest(items) AS item FROM basket)) AS n_items,
       max(len(items)) AS max_width, avg(len(items)) AS mean_width,
       avg(len(items)) / (SELECT nullif(count(DISTINCT item), 0)
                          FROM (SELECT unnest(items) AS item FROM basket)) AS density
FROM basket
)""" for name, id_col in ID_COLUMNS.items())


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and occurrences for every tag, including the long tail, and rank by support."""
    n_posts = read_table(spark, data_dir, POSTS).count()
    ranked = items.rank_items(items.item_counts(read_dataset(spark, data_dir, POSTS)))
    return ranked.selectExpr(
        "item",
        "support",
        "occurrences",
        f"try_divide(support, {n_posts}) relative_support",
        "rank",
    )


ITEM_COUNTS_SQL = f"""
SELECT item, count(DISTINCT post_id) AS support, count(*) AS occurrences,
       support / (SELECT count(*) FROM tag_lines) AS relative_support,
       row_number() OVER (ORDER BY support DESC, item) AS rank
FROM (SELECT post_id, unnest({sql.tokens()}) AS item FROM tag_lines) GROUP BY item
"""


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with at least 0.2% support, counting the receipts in the same scan."""
    return items.find_frequent_items(
        read_dataset(spark, data_dir, RECEIPTS), Threshold(0.002)
    )


FREQUENT_ITEMS_SQL = f"""
WITH {sql.RECEIPTS}, {sql.ranked(sql.share(0.002))}
SELECT item, support, n AS n_baskets FROM ranked
"""
