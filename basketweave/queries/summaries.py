"""Queries that summarize dense records or their frequent itemsets with a small set of patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketweave.operators import condensed, summaries
from basketweave.operators.mining import frequent_itemsets, mine
from basketweave.operators.threshold import Threshold
from basketweave.queries import sql
from basketweave.queries.datasets import (
    RECORDS,
    itemset,
    format_itemsets,
    n_items,
    read_dataset,
)

_SUBSETS_CTE = f"""subset AS (
    SELECT {sql.itemset_without("item")} AS itemset, support
    FROM (SELECT items, support, unnest(items) AS item FROM frequent)
)"""


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets with no proper superset of equal support (a lossless summary)."""
    itemsets = frequent_itemsets(
        read_dataset(spark, data_dir, RECORDS), Threshold(0.15)
    )
    return format_itemsets(condensed.closed_itemsets(itemsets))


CLOSED_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.RECORDS}, {sql.mined(sql.share(0.15), None)}, {_SUBSETS_CTE}
{sql.FREQUENT_ITEMSETS} ANTI JOIN subset USING (itemset, support)
"""


def maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets with no frequent proper superset."""
    itemsets = frequent_itemsets(
        read_dataset(spark, data_dir, RECORDS), Threshold(0.15)
    )
    return format_itemsets(condensed.maximal_itemsets(itemsets))


MAXIMAL_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.RECORDS}, {sql.mined(sql.share(0.15), None)}, {_SUBSETS_CTE}
{sql.FREQUENT_ITEMSETS} ANTI JOIN subset USING (itemset)
"""


def minimal_generators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets with no proper subset of equal support."""
    mined = mine(read_dataset(spark, data_dir, RECORDS), Threshold(0.15))
    return format_itemsets(
        condensed.minimal_generators(mined.itemsets, mined.vocabulary.n_baskets)
    )


MINIMAL_GENERATORS_SQL = f"""
WITH RECURSIVE {sql.RECORDS}, {sql.mined(sql.share(0.15), None)}, padded AS (
    SELECT whole AS itemset
    FROM (SELECT itemset AS whole, {sql.itemset_without("item")} AS itemset, support
          FROM (SELECT *, unnest(items) AS item FROM frequent))
    JOIN frequent USING (itemset, support)
)
{sql.FREQUENT_ITEMSETS} ANTI JOIN padded USING (itemset) WHERE support < n
"""


def negative_border(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal infrequent itemsets. Any itemset that becomes frequent must contain one."""
    records = read_dataset(spark, data_dir, RECORDS)
    return format_itemsets(condensed.negative_border(records, Threshold(0.2)))


NEGATIVE_BORDER_SQL = f"""
WITH RECURSIVE {sql.RECORDS}, {sql.mined(sql.share(0.2), None)}, known AS (
    SELECT DISTINCT unnest(items) AS item FROM basket
), candidate AS (
    SELECT item AS itemset, [item] AS items FROM known
    UNION ALL
    SELECT itemset || ' ' || item, list_append(items, item)
    FROM frequent JOIN known ON item > items[-1]
), border AS (
    SELECT itemset, items FROM (SELECT *, unnest(items) AS item FROM candidate)
    ANTI JOIN frequent USING (itemset)
    GROUP BY ALL
    HAVING bool_and(len(items) = 1 OR {sql.itemset_without("item")} IN (SELECT itemset FROM frequent))
)
SELECT itemset, len(border.items) AS n_items, count(tid) AS support
FROM border LEFT JOIN basket ON list_has_all(basket.items, border.items) GROUP BY ALL
"""


def greedy_pattern_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten patterns to maximize coverage of the records."""
    mined = mine(read_dataset(spark, data_dir, RECORDS), Threshold(0.2), max_len=4)
    return summaries.select_greedy_cover(mined, 10).select(
        "pick_no", itemset(), "support", "gain"
    )


def compressing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a code table, adding patterns while they reduce the records' description length."""
    records = read_dataset(spark, data_dir, RECORDS)
    return summaries.mine_compressing_patterns(records, Threshold(0.1)).select(
        "pick_no", itemset(), n_items(), "support", "usage", "bits_saved", "total_bits"
    )
