"""Queries that mine association rules and match patterns against baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from basketweave.functions.items import format_items
from basketweave.operators import containment, outliers, rules
from basketweave.operators.mining import mine
from basketweave.operators.threshold import Threshold
from basketweave.queries import sql
from basketweave.queries.datasets import (
    FIRST_TEST_DAY,
    RECEIPTS,
    RECORDS,
    is_in_test_period,
    itemset,
    read_dataset,
    read_watch_sets,
)

RULE_THRESHOLD = Threshold(0.002)
MAX_RULE_ITEMS = 3
MIN_CONFIDENCE = 0.5
MIN_IMPROVEMENT = 0.05


def _rules_cte(source: str = "basket", min_confidence: float = MIN_CONFIDENCE) -> str:
    return f"""{sql.mined(sql.share(0.002), MAX_RULE_ITEMS, source=source)}, rule AS (
    SELECT antecedent, lhs.items AS needs, consequent, split.support,
           split.support / lhs.support AS confidence, confidence * rhs.n / rhs.support AS lift
    FROM (SELECT {sql.itemset_without("consequent")} AS antecedent, consequent, support
          FROM (SELECT *, unnest(items) AS consequent FROM frequent)) split
    JOIN frequent lhs ON lhs.itemset = antecedent JOIN frequent rhs ON rhs.itemset = consequent
    WHERE confidence >= {min_confidence}
)"""


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate association rules with confidence and lift from the receipts' frequent itemsets."""
    mined = mine(
        read_dataset(spark, data_dir, RECEIPTS), RULE_THRESHOLD, MAX_RULE_ITEMS
    )
    mined_rules = rules.association_rules(
        mined.itemsets, mined.vocabulary.n_baskets, MIN_CONFIDENCE
    )
    return mined_rules.withColumn("antecedent", format_items("antecedent"))


ASSOCIATION_RULES_SQL = f"""
WITH RECURSIVE {sql.RECEIPTS}, {_rules_cte()}
SELECT antecedent, consequent, support, confidence, lift FROM rule
"""


def productive_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rules whose confidence exceeds that of every more general rule by at least 0.05."""
    mined = mine(
        read_dataset(spark, data_dir, RECEIPTS), RULE_THRESHOLD, MAX_RULE_ITEMS
    )
    mined_rules = rules.productive_rules(
        mined.itemsets, mined.vocabulary.n_baskets, MIN_CONFIDENCE, MIN_IMPROVEMENT
    )
    return mined_rules.withColumn("antecedent", format_items("antecedent"))


PRODUCTIVE_RULES_SQL = f"""
WITH RECURSIVE {sql.RECEIPTS}, {_rules_cte(min_confidence=0)}, rival AS (
    SELECT needs, consequent, confidence FROM rule
    UNION ALL SELECT [], itemset, support / n FROM frequent WHERE n_items = 1
)
SELECT antecedent, consequent, support, rule.confidence, lift,
       min(rule.confidence - rival.confidence) AS improvement
FROM rule JOIN rival USING (consequent)
WHERE rule.confidence >= {MIN_CONFIDENCE}
  AND list_has_all(rule.needs, rival.needs) AND rule.needs <> rival.needs
GROUP BY ALL HAVING round(improvement, 12) >= {MIN_IMPROVEMENT}
"""


def recommend_from_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three items not already in each receipt, ranked by maximum rule confidence."""
    mined = mine(
        read_dataset(spark, data_dir, RECEIPTS), RULE_THRESHOLD, MAX_RULE_ITEMS
    )
    return rules.recommend(mined, MIN_CONFIDENCE, count=3).withColumnRenamed(
        "basket_id", "line_id"
    )


RECOMMEND_FROM_RULES_SQL = f"""
WITH RECURSIVE {sql.RECEIPTS}, {_rules_cte()}
SELECT line_id, consequent AS item, max(confidence) AS confidence,
       row_number() OVER (PARTITION BY line_id ORDER BY max(confidence) DESC, consequent) AS rank
FROM held JOIN rule ON itemset = antecedent JOIN basket USING (tid)
WHERE NOT list_contains(items, consequent) GROUP BY line_id, consequent QUALIFY rank <= 3
"""


def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules on the earlier weeks and evaluate them on a holdout set of later weeks."""
    receipts = read_dataset(spark, data_dir, RECEIPTS)
    evaluated = rules.evaluate_rules_on_holdout(
        receipts,
        is_in_test_period("sold_at"),
        RULE_THRESHOLD,
        MAX_RULE_ITEMS,
        MIN_CONFIDENCE,
    )
    return evaluated.withColumn("antecedent", format_items("antecedent")).drop(
        "support", "lift"
    )


RULE_HOLDOUT_CHECK_SQL = f"""
WITH RECURSIVE {sql.RECEIPTS},
earlier AS (SELECT * FROM basket WHERE sold_at < '{FIRST_TEST_DAY}'),
later AS (SELECT * FROM basket WHERE sold_at >= '{FIRST_TEST_DAY}'), {_rules_cte("earlier")}
SELECT antecedent, consequent, confidence, count(tid) AS test_matches,
       count(tid) FILTER (list_contains(items, consequent)) AS test_hits,
       test_hits / nullif(test_matches, 0) AS test_confidence
FROM rule LEFT JOIN later ON list_has_all(items, needs) GROUP BY antecedent, consequent, confidence
"""


def watch_set_supports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact support and distinct store count for each watched itemset."""
    supports = containment.compute_itemset_supports(
        read_dataset(spark, data_dir, RECEIPTS).select("store_id", "items"),
        read_watch_sets(spark, data_dir).select("watch_id", "items"),
        expr("count(DISTINCT store_id) AS n_stores"),
        cluster_by=["store_id"],
    )
    return supports.select("watch_id", itemset(), "support", "n_stores")


WATCH_SET_SUPPORTS_SQL = f"""
WITH {sql.RECEIPTS}, {sql.WATCH_HITS}
SELECT watch_id, array_to_string(watch.items, ' ') AS itemset, count(line_id) AS support,
       count(DISTINCT basket.store_id) AS n_stores
FROM watch LEFT JOIN hit USING (watch_id) LEFT JOIN basket ON line_id = hit.tid
WHERE watch.items <> [] GROUP BY ALL
"""


def basket_pattern_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each frequent pair and triple to the receipts that contain it, for drill-down."""
    mined = mine(read_dataset(spark, data_dir, RECEIPTS), Threshold(0.005), max_len=3)
    matches = containment.match_patterns(mined, min_len=2)
    return matches.select(col("basket_id").alias("line_id"), itemset(), "support")


BASKET_PATTERN_MATCHES_SQL = f"""
WITH RECURSIVE {sql.RECEIPTS}, {sql.mined(sql.share(0.005), 3)}
SELECT tid AS line_id, itemset, support FROM held JOIN frequent USING (itemset, n_items)
WHERE n_items > 1
"""


def pattern_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record's typicality by the frequent patterns it contains, to detect outliers."""
    scores = outliers.score_typicality(
        read_dataset(spark, data_dir, RECORDS), Threshold(0.2), max_len=3
    )
    return scores.withColumnRenamed("basket_id", "record_id")


PATTERN_OUTLIER_SCORES_SQL = f"""
WITH RECURSIVE {sql.RECORDS}, {sql.mined(sql.share(0.2), 3)}
SELECT record_id, count(itemset) AS n_patterns,
       coalesce(sum(support) / (SELECT sum(support) FROM frequent), 0) AS typicality
FROM basket LEFT JOIN held USING (tid) LEFT JOIN frequent USING (itemset) GROUP BY record_id
"""
