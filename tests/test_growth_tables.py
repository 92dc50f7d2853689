"""Test ranks, groups, shards, prefixes and the item index on data small enough to check by hand."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from basketweave import Threshold, frequent_itemsets, tokenize
from basketweave.operators import baskets as basket_ops
from basketweave.operators import items, patterns, projections
from basketweave.operators.vocabulary import encode_baskets
from basketweave.plans.measured import checkpoint_and_measure
from basketweave.queries import growth
from basketweave.sources.tables import create_small_dataframe
from tests.support.results import rows, collect_supports

LINES = ["1 3 4 2 5", "2 3 5", "1 2 3 5", "2 5 ", "2 5 6 1", "1 2 3 4"]
HALF_SUPPORT = Threshold(0.5)


@pytest.fixture(scope="module")
def baskets(spark):
    return tokenize(
        create_small_dataframe(spark, enumerate(LINES), "basket_id long, line string")
    )


@pytest.fixture(scope="module")
def ranked(baskets):
    return checkpoint_and_measure(
        items.rank_items(items.find_frequent_items(baskets, HALF_SUPPORT))
    )


def test_tokenize_splits_on_only_five_whitespace_characters(spark):
    lines = [
        (1, " a\tb\n\rc\fa  "),
        (2, "a\vb c\N{NO-BREAK SPACE}d"),
        (3, " "),
        (4, None),
    ]
    tokenized = tokenize(
        create_small_dataframe(spark, lines, "basket_id long, line string")
    )
    assert dict(tokenized.collect()) == {
        1: ["a", "b", "c", "a"],
        2: ["a\vb", "c\N{NO-BREAK SPACE}d"],
        3: [],
        4: [],
    }
    assert rows(basket_ops.count_baskets(tokenized)) == [(4,)]
    assert rows(basket_ops.explode_items(tokenized).where("is_repeat")) == [
        (1, 4, "a", True)
    ]


def test_duplicate_items_count_as_occurrences_but_not_support(spark):
    df = tokenize(
        create_small_dataframe(
            spark, [("x x x y",), ("y",), ("",), ("z",)], "line string"
        )
    )
    assert rows(items.item_counts(df)) == [("x", 1, 3), ("y", 2, 2), ("z", 1, 1)]
    assert rows(items.find_frequent_items(df, HALF_SUPPORT)) == [("y", 2, 4)]
    assert rows(items.find_frequent_items(df, HALF_SUPPORT, distinct=False)) == [
        ("x", 3, 4),
        ("y", 2, 4),
    ]


def test_ranks_items_by_support_then_lexicographically(ranked):
    assert rows(ranked.frame, "rank", "item") == [
        (1, "2"),
        (2, "5"),
        (3, "1"),
        (4, "3"),
    ]


@pytest.mark.parametrize(
    ("n_groups", "gids"), [(3, "1122333"), (4, "1234444"), (10, "1234567")]
)
def test_assigns_remainder_to_last_group(spark, n_groups, gids):
    grouped = items.assign_item_groups(spark.range(1, 8).toDF("rank"), n_groups)
    assert "".join(str(gid) for _, gid in rows(grouped)) == gids


def test_group_projections_and_item_counts(baskets, ranked):
    groups = checkpoint_and_measure(items.assign_item_groups(ranked, 2))
    shards = projections.build_group_projections(baskets, groups)
    assert rows(shards.groupBy("gid", "items").count()) == [
        (1, "2", 1),
        (1, "2 5", 5),
        (2, "2 1 3", 1),
        (2, "2 5 1", 1),
        (2, "2 5 1 3", 2),
        (2, "2 5 3", 1),
    ]
    second_group_counts = projections.count_group_items(shards, groups, 3).where(
        "gid = 2"
    )
    assert rows(second_group_counts, "rank", "item", "support") == [
        (1, "2", 5),
        (2, "5", 4),
        (3, "1", 4),
        (4, "3", 4),
    ]


def test_each_task_writes_shards_for_few_groups(spark, training_tables):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "48")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
    files = list(
        map(Path, growth.group_projections(session, training_tables).inputFiles())
    )
    groups_per_task = Counter(path.name.split("-")[1] for path in files)
    assert len({path.parent for path in files}) == growth.N_GROUPS
    assert max(groups_per_task.values()) <= 4


def test_mining_one_shard_finds_all_itemsets_of_its_group(baskets, ranked):
    shard = projections.build_group_projections(
        baskets, items.assign_item_groups(ranked, 2)
    ).where("gid = 2")
    group_filter = "arrays_overlap(items, array('1', '3'))"
    shard_itemsets = frequent_itemsets(shard, Threshold(min_count=3)).where(
        group_filter
    )
    assert collect_supports(shard_itemsets) == collect_supports(
        frequent_itemsets(baskets, HALF_SUPPORT).where(group_filter)
    )


def test_prefix_counts(baskets, ranked):
    prefixes = projections.build_prefix_counts(items.order_baskets(baskets, ranked))
    assert rows(prefixes, "path", "support", "item_total") == [
        ("2", 6, 6),
        ("2 1", 1, 4),
        ("2 1 3", 1, 4),
        ("2 5", 5, 5),
        ("2 5 1", 3, 4),
        ("2 5 1 3", 2, 4),
        ("2 5 3", 1, 4),
    ]


def test_weighted_prefix_counts(spark):
    weighted_baskets = [(["a", "b"], 3), (["a"], 2), ([], 9)]
    ordered_df = create_small_dataframe(
        spark, weighted_baskets, "items array<string>, times long"
    )
    prefixes = projections.build_prefix_counts(ordered_df, weight="times")
    assert rows(prefixes, "path", "support") == [("a", 5), ("a b", 3)]


def test_conditional_pattern_bases_and_item_counts(baskets, ranked):
    ordered_df = items.order_baskets(baskets, ranked)
    bases_with_item_1 = [
        ("1", "2", 1),
        ("1", "2 5", 3),
        ("3", "2 1", 1),
        ("3", "2 5 1", 2),
    ]
    other_bases = [("3", "2 5", 1), ("5", "2", 5)]
    assert rows(projections.build_conditional_bases(ordered_df)) == sorted(
        bases_with_item_1 + other_bases
    )
    assert (
        rows(projections.build_conditional_bases(ordered_df, containing="1"))
        == bases_with_item_1
    )

    conditional_counts = projections.count_conditional_items(
        encode_baskets(baskets, HALF_SUPPORT)
    )
    assert rows(conditional_counts.where("item = '3'"), "rank", "other", "support") == [
        (1, "2", 4),
        (2, "1", 3),
        (3, "5", 3),
    ]


def test_item_patterns_are_ordered_by_descending_support(baskets):
    itemsets = checkpoint_and_measure(
        frequent_itemsets(baskets, HALF_SUPPORT, max_len=2)
    ).frame
    ranks = rows(patterns.rank_patterns(itemsets).where("item = '5'"), "rank", "items")
    index = patterns.build_item_index(itemsets).where("item = '5'").first()["patterns"]
    assert ranks == [(1, "2 5"), (2, "5"), (3, "1 5"), (4, "3 5")]
    assert [" ".join(entry["items"]) for entry in index] == [
        itemset for _, itemset in ranks
    ]


def test_merge_keeps_max_support_without_int32_overflow(spark):
    schema = "items array<string>, support long"
    first_df = create_small_dataframe(
        spark, [(["a", "b"], 2), (["c"], 3_000_000_000)], schema
    )
    second_df = create_small_dataframe(
        spark, [(["b", "a", "b"], 5), (["c"], 1)], schema
    )
    merged_df = patterns.merge_itemsets(first_df, second_df)
    assert rows(merged_df) == [("a b", 5, 2), ("c", 3_000_000_000, 2)]
    assert rows(patterns.filter_by_length(merged_df, 1), "items") == [("c",)]
    assert patterns.filter_by_length(merged_df, 0).isEmpty()
