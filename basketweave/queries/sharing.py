"""Queries that produce sanitized or synthetic receipts for external sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketweave.functions.items import format_items
from basketweave.jobs.release import release_baskets
from basketweave.models.generator import BasketGenerator
from basketweave.operators.baskets import normalize_baskets
from basketweave.operators.threshold import Threshold
from basketweave.plans.measured import checkpoint
from basketweave.plans.workspace import new_folder_path
from basketweave.queries.datasets import RECEIPTS, read_dataset, read_watch_sets
from basketweave.sources.text import write_baskets


def hide_sensitive_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sanitized receipts in which no watched itemset of two or more items is frequent."""
    receipts = read_dataset(spark, data_dir, RECEIPTS).selectExpr(
        "basket_id AS line_id", "items"
    )
    watch_sets = normalize_baskets(read_watch_sets(spark, data_dir)).where(
        "size(items) >= 2"
    )
    sanitized = release_baskets(
        receipts, watch_sets, Threshold(0.002), new_folder_path(spark, "released")
    )
    return sanitized.select(
        "line_id",
        format_items("items").alias("line"),
        format_items("removed").alias("removed"),
    )


def synthesize_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write synthetic test receipts that match the source's row count and approximate its distribution."""
    receipts = read_dataset(spark, data_dir, RECEIPTS)
    generator = BasketGenerator.fit(
        receipts, min_support=0.004, path=new_folder_path(spark, "model")
    )
    synthetic = checkpoint(generator.generate(receipts.count(), seed=1))
    write_baskets(synthetic, new_folder_path(spark, "artificial"))
    return synthetic.select(
        synthetic.basket_id.alias("basket_no"), format_items("items").alias("line")
    )
