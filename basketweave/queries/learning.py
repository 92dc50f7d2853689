"""Model training and inference queries."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from basketweave.models.classifiers import PatternClassifier, RuleClassifier
from basketweave.models.recommenders import CooccurrenceModel, hold_out_last_item
from basketweave.models.segments import segment_baskets
from basketweave.models.topics import MissionModel
from basketweave.models.vectors import item_vectors, find_nearest_items
from basketweave.operators.threshold import Threshold
from basketweave.operators.vocabulary import encode_baskets
from basketweave.plans.joins import lookup_join
from basketweave.plans.workspace import new_folder_path
from basketweave.queries import sql
from basketweave.queries.datasets import (
    FIRST_TEST_DAY,
    RECEIPTS,
    RECORDS,
    is_in_test_period,
    itemset,
    read_dataset,
)


def _split_training_records(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return labelled records before the test period, and all others with ``label`` dropped."""
    records = read_dataset(spark, data_dir, RECORDS)
    is_training = coalesce(
        col("label").isNotNull() & ~is_in_test_period("checked_on"), lit(False)
    )
    return records.where(is_training), records.where(~is_training).drop("label")


def rule_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save interpretable fault rules, then classify holdout records by the best match."""
    training, holdout = _split_training_records(spark, data_dir)
    model = RuleClassifier.fit(
        training, "label", Threshold(Fraction(1, 20)), 3, Fraction(4, 5)
    )
    model.rules.write.parquet(new_folder_path(spark, "fault-rules"))
    return model.predict(holdout).select(
        col("basket_id").alias("record_id"), "prediction", itemset(), "confidence"
    )


RULE_CLASSIFIER_SQL = f"""
WITH RECURSIVE {sql.RECORDS}, training AS (
    SELECT * FROM basket WHERE label IS NOT NULL AND checked_on < '{FIRST_TEST_DAY}'
), {sql.mined("(n + 19) // 20", 3, source="training")}, rule AS (
    SELECT itemset, string_split(itemset, ' ') AS needs, count(*) AS support,
           count(*) FILTER (label) AS faulty, 2 * faulty > support AS verdict,
           greatest(faulty, support - faulty) / support AS confidence
    FROM held JOIN training USING (tid) GROUP BY itemset
    HAVING 5 * greatest(faulty, support - faulty) >= 4 * support
)
SELECT record_id,
       coalesce(verdict, (SELECT 2 * count(*) FILTER (label) > count(*) FROM training))
           AS prediction,
       itemset, confidence
FROM (FROM basket ANTI JOIN training USING (tid)) LEFT JOIN rule ON list_has_all(items, needs)
QUALIFY row_number() OVER (PARTITION BY tid ORDER BY confidence DESC, support DESC, itemset) = 1
"""


def pattern_feature_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fault probability of each holdout record, using itemsets as features."""
    training, holdout = _split_training_records(spark, data_dir)
    model = PatternClassifier.fit(training, "label", Threshold(0.05), max_len=3)
    return model.predict(holdout).withColumnRenamed("basket_id", "record_id")


def basket_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier receipts and predict five candidates for each test receipt's last item."""
    receipts = read_dataset(spark, data_dir, RECEIPTS)
    model = CooccurrenceModel.fit(receipts.where(~is_in_test_period("sold_at")))
    test_baskets = hold_out_last_item(
        receipts.where(is_in_test_period("sold_at"))
    ).drop("hidden")
    return model.complete(test_baskets, count=5).withColumnRenamed(
        "basket_id", "line_id"
    )


def shopper_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased items per shopper, based on their training-period receipts."""
    receipts = read_dataset(spark, data_dir, RECEIPTS)
    training = receipts.where(
        col("shopper_id").isNotNull() & ~is_in_test_period("sold_at")
    )
    return CooccurrenceModel.fit(training).recommend(training, "shopper_id", count=10)


def record_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the records into eight segments that can be mined and profiled separately."""
    segments = segment_baskets(read_dataset(spark, data_dir, RECORDS), n_segments=8)
    return segments.withColumnRenamed("basket_id", "record_id")


def item_vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an embedding for each frequent item and return its five nearest neighbours."""
    vector_dir = new_folder_path(spark, "item-vectors")
    encoded = encode_baskets(read_dataset(spark, data_dir, RECEIPTS), Threshold(0.002))
    item_vectors(encoded, n_dimensions=64).write.parquet(vector_dir)
    return find_nearest_items(spark.read.parquet(vector_dir), count=5)


def basket_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt's distribution over 12 topics (shopping missions), with their top items.

    Every non-empty receipt has one row per topic, and its shares sum to 1. The full topic-item
    probability table is written to Parquet.
    """
    receipts = read_dataset(spark, data_dir, RECEIPTS)
    model = MissionModel.fit(receipts, n_missions=12)
    model.item_probabilities().write.parquet(new_folder_path(spark, "missions"))
    top_items_expr = "array_join(sort_array(collect_list(struct(rank, item))).item, ' ') AS typical_items"
    top_items = (
        model.typical_items(count=10).groupBy("mission").agg(expr(top_items_expr))
    )
    topic_shares = lookup_join(model.mission_shares(receipts), top_items, ["mission"])
    return topic_shares.selectExpr(
        "basket_id AS line_id", "mission", "share", "typical_items"
    )
