"""Analyses that compare patterns across thresholds, weeks, classes and stores."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketweave.operators import comparisons
from basketweave.operators.threshold import Threshold
from basketweave.queries import sql
from basketweave.queries.datasets import RECEIPTS, RECORDS, itemset, read_dataset

SWEEP_PER_MILLE = [2, 5, 10, 20, 70, 500]


def support_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the itemset count and basket coverage for each support threshold and itemset length."""
    min_supports = [per_mille / 1000 for per_mille in SWEEP_PER_MILLE]
    grid = comparisons.sweep_thresholds(
        read_dataset(spark, data_dir, RECEIPTS), min_supports, max_len=3
    )
    per_mille_sql = "bigint(rint(1000 * min_support)) AS per_mille"
    return grid.selectExpr(per_mille_sql, "* EXCEPT (min_support)")


SUPPORT_THRESHOLD_SWEEP_SQL = f"""
WITH RECURSIVE {sql.RECEIPTS}, {sql.mined(sql.share(min(SWEEP_PER_MILLE) / 1000), 3)}, grid AS (
    SELECT per_mille::BIGINT AS per_mille, unnest([1, 2, 3])::BIGINT AS n_items,
           greatest(ceil(per_mille / 1000 * (SELECT count(*) FROM basket)), 1)::BIGINT AS min_count
    FROM unnest({SWEEP_PER_MILLE}) AS choice(per_mille)
)
SELECT grid.*, count(DISTINCT itemset) AS n_itemsets, count(DISTINCT tid) AS n_covered
FROM grid LEFT JOIN frequent ON frequent.n_items = grid.n_items AND support >= min_count
LEFT JOIN held USING (itemset) GROUP BY ALL
"""


def emerging_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets whose relative support in the receipts at least doubled week over week."""
    emerging = comparisons.emerging_itemsets(
        read_dataset(spark, data_dir, RECEIPTS),
        "sold_at",
        Threshold(0.005, min_count=3),
        max_len=3,
        growth=Fraction(2),
    )
    return emerging.select("week_start", itemset(), "support", "previous_support")


EMERGING_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.RECEIPTS}, weekly AS (
    SELECT tid, items, date_trunc('week', sold_at)::DATE AS week FROM basket
    WHERE sold_at IS NOT NULL
), {sql.mined(sql.share(0.005, 3), 3, by="week", source="weekly")}
SELECT grp AS week_start, itemset, support,
       count(*) FILTER (list_has_all(weekly.items, frequent.items)) AS previous_support
FROM frequent JOIN weekly ON week = grp - 7
GROUP BY grp, n, itemset, support HAVING support * count(*) >= 2 * previous_support * n
"""


def class_contrast_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute combinations that distinguish faulty from non-faulty records."""
    records = read_dataset(spark, data_dir, RECORDS)
    patterns = comparisons.find_contrast_patterns(
        records, "label", Threshold(0.05), 3, Fraction(1, 10)
    )
    return patterns.select(
        itemset(), "support_true", "support_false", "share_true", "share_false"
    )


CLASS_CONTRAST_PATTERNS_SQL = f"""
WITH RECURSIVE {sql.RECORDS}, labelled AS (
    SELECT *, count(*) FILTER (label) OVER () AS n_true,
           count(*) FILTER (NOT label) OVER () AS n_false
    FROM basket WHERE label IS NOT NULL
), {sql.mined(sql.share(0.05), 3, source="labelled")}
SELECT itemset, count(*) FILTER (label) AS support_true,
       count(*) FILTER (NOT label) AS support_false,
       support_true / n_true AS share_true, support_false / n_false AS share_false
FROM held JOIN labelled USING (tid) WHERE n_true > 0 AND n_false > 0
GROUP BY itemset, n_true, n_false
HAVING 10 * abs(support_true * n_false - support_false * n_true) >= n_true * n_false
"""


def itemset_store_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frequent itemset's store counts and top store, to show if it is chain-wide or local."""
    receipts = read_dataset(spark, data_dir, RECEIPTS)
    return comparisons.compute_itemset_distribution(
        receipts, "store_id", Threshold(0.002), max_len=3
    ).select(
        itemset(),
        "support",
        col("n_groups").alias("n_stores"),
        col("n_frequent_groups").alias("n_frequent_stores"),
        col("top_group").alias("top_store_id"),
        "top_support",
    )


ITEMSET_STORE_SPREAD_SQL = f"""
WITH RECURSIVE {sql.RECEIPTS}, {sql.mined(sql.share(0.002), 3)}, local AS (
    SELECT itemset, store_id, count(*) AS here FROM held JOIN basket USING (tid) GROUP BY ALL
)
SELECT itemset, sum(here)::BIGINT AS support, count(*) AS n_stores,
       count(*) FILTER (here >= {sql.share(0.002)}) AS n_frequent_stores,
       first(store_id ORDER BY here DESC, store_id) AS top_store_id, max(here) AS top_support
FROM local JOIN (SELECT store_id, count(*) AS n FROM basket GROUP BY ALL) USING (store_id)
GROUP BY itemset
"""
