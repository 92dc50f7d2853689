"""Load and export the transaction datasets, and format itemset results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, to_date

from basketweave.functions.items import length, format_items
from basketweave.operators.baskets import tokenize
from basketweave.plans.workspace import new_folder_path
from basketweave.sources.files import Location
from basketweave.sources.tables import read_table
from basketweave.sources.text import to_transaction_lines

RECEIPTS = "basket_lines"
RECORDS = "trait_lines"
POSTS = "tag_lines"
ID_COLUMNS = {RECEIPTS: "line_id", RECORDS: "record_id", POSTS: "post_id"}

# Train/test split date: models train on earlier data and are tested on the rest.
FIRST_TEST_DAY = "2025-04-14"
# Target item for the drill-down queries.
CHOSEN_ITEM = "417"


def read_lines(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a transaction table without tokenizing its lines."""
    return read_table(spark, data_dir, table_name, spread_by=ID_COLUMNS[table_name])


def read_dataset(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a transaction table as tokenized baskets, preserving its other columns."""
    lines = read_lines(spark, data_dir, table_name)
    return tokenize(lines).withColumnRenamed(ID_COLUMNS[table_name], "basket_id")


def read_watch_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the watch sets as ``watch_id, store_id, items``."""
    return tokenize(read_table(spark, data_dir, "watch_sets"))


def export_dataset(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Export a transaction table to a flat directory of text files and return its path."""
    output_dir = new_folder_path(spark, table_name)
    to_transaction_lines(read_lines(spark, data_dir, table_name)).write.text(output_dir)
    return output_dir


def export_dated_receipts(spark: SparkSession, data_dir: str) -> str:
    """Export receipts to ``receipts/<sale date or undated>/`` and return the archive root."""
    archive = Location(spark, new_folder_path(spark, "archive"))
    receipts_dir = archive / "receipts"
    day = expr("coalesce(string(to_date(sold_at)), 'undated')")
    receipts = (
        read_table(spark, data_dir, RECEIPTS)
        .withColumn("day", day)
        .hint("rebalance", "day")
    )
    to_transaction_lines(receipts, by=["day"]).write.partitionBy("day").text(
        receipts_dir.path
    )
    for partition_name in receipts_dir.names():
        (receipts_dir / partition_name).move_to(
            receipts_dir / partition_name.removeprefix("day=")
        )
    return archive.path


def is_in_test_period(column: str) -> Column:
    """Return whether a date or timestamp is in the test period, or null for null input."""
    return to_date(column) >= to_date(lit(FIRST_TEST_DAY))


def itemset() -> Column:
    """Format ``items`` as a string column named ``itemset``."""
    return format_items("items").alias("itemset")


def n_items(column: str = "items") -> Column:
    """Return the length of an array column, aliased as ``n_items``."""
    return length(column).alias("n_items")


def format_itemsets(itemsets: DataFrame) -> DataFrame:
    """Project itemsets to the output columns ``itemset, n_items, support``."""
    return itemsets.select(itemset(), n_items(), "support")
