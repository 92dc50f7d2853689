"""Tests for the scalable execution primitives and the physical plans they produce."""

from __future__ import annotations

import re
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from basketweave import Threshold
from basketweave.operators.combinations import combinations
from basketweave.operators.items import order_baskets
from basketweave.operators.search import count_combinations
from basketweave.operators.vocabulary import build_vocabulary
from basketweave.plans import limits
from basketweave.plans.concurrency import run_concurrently
from basketweave.plans.joins import lookup_join
from basketweave.plans.limits import BROADCAST_BYTES
from basketweave.plans.measured import checkpoint_and_measure
from basketweave.plans.ranking import rank_rows, with_running_total, top_n_per_group
from basketweave.plans.workspace import (
    new_folder_path,
    ensure_shared_folder,
    materialize_to_parquet,
)
from basketweave.queries.datasets import RECEIPTS, read_dataset
from tests.support.results import rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def make_skewed_df(spark):
    """Return 6,000 rows where half have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 50 END AS key"
    return spark.range(0, 6000, numPartitions=4).selectExpr("id", key_expr)


def test_checkpoint_and_measure_reports_row_count_and_byte_size(spark):
    def measure_with_text_length(length):
        nested_expr = f"array(struct(repeat('x', {length}) AS text)) AS nested"
        return checkpoint_and_measure(
            spark.range(100).selectExpr("id", nested_expr), top="max(id)"
        )

    small = measure_with_text_length(1)
    large = measure_with_text_length(1001)
    assert (small.rows, small.metrics["top"]) == (100, 99)
    assert large.bytes - small.bytes == 100 * 1000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(any_spark, how):
    lookup_df = any_spark.range(40).selectExpr("id % 20 AS key", "id AS value")
    expected_df = make_skewed_df(any_spark).join(lookup_df, "key", how)
    for probe_side in (
        make_skewed_df(any_spark),
        checkpoint_and_measure(make_skewed_df(any_spark)),
    ):
        assert rows(lookup_join(probe_side, lookup_df, ["key"], how)) == rows(
            expected_df
        )


@pytest.mark.parametrize("is_stored", [False, True])
def test_lookup_join_splits_hot_key_across_partitions(spark, is_stored):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, "0")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    probe_side = (
        checkpoint_and_measure(make_skewed_df(session))
        if is_stored
        else make_skewed_df(session)
    )
    joined_df = lookup_join(probe_side, session.range(50).toDF("key"), ["key"])
    key_partition_counts = Counter(rows(joined_df.select("key", spark_partition_id())))
    assert max(key_partition_counts.values()) <= 1500


@pytest.fixture
def large_cluster(spark, monkeypatch):
    """Return a session that simulates 2,000 cores and splits even small skewed partitions."""
    monkeypatch.setattr(limits, "parallelism", lambda _: 2000)
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, "100")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    return session


def count_shuffled_rows(df):
    """Return the sorted row counts of the shuffle stages. ``df`` must be collected first."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return sorted(
        map(float, re.findall(r"ShuffleQueryStage \(\d+\).*rowCount=([\d.E+]+)", plan))
    )


@pytest.mark.parametrize("is_stored", [False, True])
def test_uniform_keys_are_shuffled_once_at_high_parallelism(large_cluster, is_stored):
    probe_df = large_cluster.range(0, 900, numPartitions=4).selectExpr(
        "id % 300 AS key"
    )
    lookup_df = large_cluster.range(300).toDF("key")
    joined_df = lookup_join(
        checkpoint_and_measure(probe_df) if is_stored else probe_df, lookup_df, ["key"]
    )
    assert len(joined_df.collect()) == 900
    assert count_shuffled_rows(joined_df) == [300, 900]


@pytest.mark.parametrize("is_stored", [False, True])
def test_hot_key_is_split_despite_downstream_group_by_on_join_key(
    large_cluster, is_stored
):
    probe_side = (
        checkpoint_and_measure(make_skewed_df(large_cluster))
        if is_stored
        else make_skewed_df(large_cluster)
    )
    joined_df = lookup_join(probe_side, large_cluster.range(50).toDF("key"), ["key"])
    counts_df = joined_df.groupBy("key", spark_partition_id()).agg(
        F.count("*"), F.sum("id")
    )
    assert max(count for _, _, count, _ in rows(counts_df)) <= 1500


def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, cramped_spark, plan_of
):
    def get_join_plan(session):
        return plan_of(
            lookup_join(make_skewed_df(session), session.range(9).toDF("key"), ["key"])
        )

    assert "BroadcastHashJoin" in get_join_plan(spark)
    assert "Broadcast" not in get_join_plan(cramped_spark)
    assert "_salt" in get_join_plan(cramped_spark)


def test_running_totals_carry_across_range_partitions(any_spark):
    ids_by_key = {}
    for row_id, key in rows(make_skewed_df(any_spark)):
        ids_by_key.setdefault(key, []).append(row_id)
    totals_df = with_running_total(
        make_skewed_df(any_spark), col("id"), ["id"], by=["key"]
    )
    expected = [
        pair for ids in ids_by_key.values() for pair in zip(ids, accumulate(ids))
    ]
    assert rows(totals_df, "id", "total") == sorted(expected)


def test_ranking_large_table_avoids_single_partition(cramped_spark, plan_of):
    ranked_df = rank_rows(make_skewed_df(cramped_spark), [desc("id")])
    assert "SinglePartition" not in plan_of(ranked_df)
    assert rows(ranked_df, "id", "rank") == [
        (row_id, 6000 - row_id) for row_id in range(6000)
    ]


@pytest.mark.parametrize("count", [2, 2500])
def test_top_n_per_group_handles_hot_key(spark, count):
    top_df = top_n_per_group(make_skewed_df(spark), count, ["id"], by=["key"]).where(
        "key = 0"
    )
    assert rows(top_df, "rank", "id") == [
        (index + 1, 2 * index) for index in range(count)
    ]


def test_pairs_of_large_basket_are_distributed_across_partitions(cramped_spark):
    basket_df = cramped_spark.range(0, 1, numPartitions=1).selectExpr(
        "sequence(id, 199) AS codes"
    )
    counts_df = combinations(basket_df, 2).groupBy(spark_partition_id()).count()
    counts = [count for _, count in rows(counts_df)]
    assert sum(counts) == 200 * 199 // 2
    assert max(counts) < 0.75 * sum(counts)


def test_shuffles_partial_counts_but_not_baskets(spark, sample_tables, plan_of):
    receipts_df = read_dataset(spark, sample_tables, RECEIPTS)
    vocabulary = build_vocabulary(receipts_df, Threshold(0.01))
    order_plan = plan_of(order_baskets(receipts_df, vocabulary.ranked))
    assert order_plan.count("Exchange") == plan_of(receipts_df).count("Exchange")
    assert "ReadSchema: struct<line_id:bigint,line:string>" in order_plan
    assert order_plan.count("regexp_replace") == 1

    count_plan = plan_of(count_combinations(vocabulary.encode(receipts_df), 2))
    assert count_plan.count("Exchange") == 1
    assert (
        count_plan.index("Exchange")
        < count_plan.index("partial_count")
        < count_plan.index("Generate")
    )


def test_workspace_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_folder_path(spark, "work")
    second_path = new_folder_path(spark, "work")
    assert first_path != second_path
    assert first_path.startswith(
        spark.conf.get("spark.checkpoint.dir", ensure_shared_folder(spark))
    )


def test_materialize_to_parquet_preserves_rows_and_schema_even_when_empty(spark):
    assert rows(materialize_to_parquet(make_skewed_df(spark), "rows")) == rows(
        make_skewed_df(spark)
    )
    assert (
        materialize_to_parquet(make_skewed_df(spark).where("id < 0"), "rows").dtypes
        == make_skewed_df(spark).dtypes
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
