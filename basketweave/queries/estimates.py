"""Approximate queries with stated error bounds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from basketweave.operators import pairs, sketches
from basketweave.operators.threshold import Threshold
from basketweave.operators.vocabulary import encode_baskets
from basketweave.plans.concurrency import run_concurrently
from basketweave.plans.joins import union_all
from basketweave.plans.workspace import new_folder_path
from basketweave.queries import sql
from basketweave.queries.datasets import (
    ID_COLUMNS,
    POSTS,
    RECEIPTS,
    RECORDS,
    itemset,
    n_items,
    read_dataset,
    read_watch_sets,
)


def approx_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate itemsets in at least 10% of records, with relative support accurate to 0.01."""
    records = read_dataset(spark, data_dir, RECORDS)
    estimates = sketches.estimate_frequent_itemsets(
        records, min_support=0.1, max_len=4, error=0.01
    )
    return estimates.select(itemset(), n_items(), "share_estimate")


def approx_itemset_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct shoppers who bought each frequent itemset."""
    receipts = read_dataset(spark, data_dir, RECEIPTS)
    estimates = sketches.estimate_itemset_reach(
        receipts, "shopper_id", Threshold(0.002), max_len=3
    )
    return estimates.select(
        itemset(), "support", col("reach").alias("shoppers_estimate")
    )


def approx_similar_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with Jaccard similarity of at least 0.5 among tags in three or more posts.

    Comparing only tags of similar support is cheap enough to compute the result exactly.
    """
    posts = encode_baskets(read_dataset(spark, data_dir, POSTS), Threshold(min_count=3))
    similar_pairs = pairs.find_similar_pairs(posts, min_similarity=0.5)
    return similar_pairs.selectExpr(
        *pairs.SORTED_PAIR_EXPRS, "similarity AS similarity_estimate"
    )


APPROX_SIMILAR_TAGS_SQL = f"""
WITH {sql.POSTS}, {sql.PAIRS}
SELECT item AS item_a, other AS item_b,
       support / (held + other_held - support) AS similarity_estimate
FROM pair WHERE item < other AND held >= 3 AND other_held >= 3 AND similarity_estimate >= 0.5
"""


def approx_mining_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct item and pair counts and the basket size distribution to plan a run."""

    def estimate_size(name: str) -> DataFrame:
        stats = sketches.estimate_mining_size(read_dataset(spark, data_dir, name))
        return stats.select(lit(name).alias("dataset"), "*")

    return union_all(
        run_concurrently(spark, *(partial(estimate_size, name) for name in ID_COLUMNS))
    )


def approx_watch_set_supports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the support of each watch set from persisted sketches of the receipts."""
    sketch_dir = new_folder_path(spark, "summary")
    sketches.build_support_sketches(
        read_dataset(spark, data_dir, RECEIPTS)
    ).write.parquet(sketch_dir)
    estimates = sketches.estimate_supports(
        spark.read.parquet(sketch_dir), read_watch_sets(spark, data_dir)
    )
    return estimates.select("watch_id", n_items(), "estimate")
