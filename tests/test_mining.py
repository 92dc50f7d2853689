"""Tests comparing the miner with a brute-force reference across strategies and data shapes."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from basketweave import Threshold, frequent_itemsets, itemsets_containing, mine
from basketweave.operators import bitmaps
from basketweave.operators.baskets import collapse_baskets
from basketweave.operators.condensed import negative_border
from basketweave.operators.items import order_baskets
from basketweave.operators.mining import count_item_combinations
from basketweave.operators.top_k import mine_top_k_itemsets
from basketweave.operators.utility import mine_high_utility_itemsets
from basketweave.plans import limits
from basketweave.sources.tables import create_small_dataframe
from tests.support import brute
from tests.support.results import make_baskets_df, rows, collect_supports
from tests.support.tables import EDGE_CASE_ITEMS

EDGE_CASE_BASKETS = [
    None,
    [],
    [None],
    ["9", None, "9", "10"],
    ["", "two words", "9"],
    ["", "two words"],
]
SPARSE_BASKETS = [*brute.random_baskets(1, 150, EDGE_CASE_ITEMS, 7), *EDGE_CASE_BASKETS]
DENSE_BASKETS = [*brute.random_baskets(2, 150, "abcdefghij", 40), *EDGE_CASE_BASKETS]
STRATEGIES = ["combinations", "bitmaps"]


@pytest.mark.parametrize(
    ("threshold", "n_baskets", "min_count"),
    [
        (Threshold(0.5), 6, 3),
        (Threshold(0.07), 100, 8),
        (Threshold(Fraction(7, 100)), 100, 7),
        (Threshold(0.07, data_size=50), 100, 4),
        (Threshold(0.5, data_size=6_000_000_000), 100, 3_000_000_000),
        (Threshold(0.01, min_count=3), 100, 3),
        (Threshold(0.5), 0, 1),
    ],
)
def test_threshold_count_matches_column_expression(
    spark, threshold, n_baskets, min_count
):
    sizes_df = spark.range(n_baskets, n_baskets + 1)
    assert threshold.count(n_baskets) == min_count
    assert sizes_df.select(threshold.column(sizes_df["id"])).first()[0] == min_count


@pytest.mark.parametrize(
    "arguments",
    [{"min_support": min_support} for min_support in (0, -0.1, 1.5, math.nan)]
    + [{"min_count": 0}, {"data_size": 0}],
)
def test_invalid_thresholds_are_rejected(arguments):
    with pytest.raises(ValueError):
        Threshold(**arguments)


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_sparse_baskets_match_brute_force(any_spark, strategy):
    baskets_df = make_baskets_df(any_spark, SPARSE_BASKETS)
    itemsets_df = frequent_itemsets(
        baskets_df, Threshold(min_count=2), strategy=strategy
    )
    assert collect_supports(itemsets_df) == brute.frequent(SPARSE_BASKETS, 2)


def test_dense_baskets_are_mined_with_bitmaps_without_length_limit(spark):
    mined = mine(make_baskets_df(spark, DENSE_BASKETS), Threshold(0.05))
    assert bitmaps.is_dense(mined.baskets)
    assert collect_supports(mined.itemsets) == brute.frequent(
        DENSE_BASKETS, 0.05 * len(DENSE_BASKETS)
    )


def test_candidates_over_broadcast_limit_are_not_collected(spark, monkeypatch):
    session = spark.newSession()
    broadcast_limit = 2000
    collected_tables = []
    session.conf.set(limits.BROADCAST_BYTES.key, str(broadcast_limit))
    session.conf.set(limits.TASK_BYTES.key, "6000")
    baskets_df = make_baskets_df(session, DENSE_BASKETS)
    to_arrow = type(baskets_df).toArrow

    def spy_to_arrow(df):
        collected_tables.append(to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(baskets_df), "toArrow", spy_to_arrow)
    expected = brute.frequent(DENSE_BASKETS, 0.05 * len(DENSE_BASKETS))
    assert (
        collect_supports(
            frequent_itemsets(baskets_df, Threshold(0.05), strategy="bitmaps")
        )
        == expected
    )
    assert (
        sum(table.nbytes for table in collected_tables)
        <= broadcast_limit
        < sum(map(len, expected))
    )


def test_negative_border_of_dense_baskets_includes_zero_support_itemsets(any_spark):
    baskets_df = make_baskets_df(
        any_spark, map(list, ["abcdefx", "abcdefy"] * 3 + ["abcdefz"])
    )
    assert rows(negative_border(baskets_df, Threshold(0.4))) == [("x y", 0), ("z", 1)]


def test_baskets_with_duplicate_ids_are_not_merged(any_spark):
    all_items = list("abcdefghijklmnopqrstuvwx")
    narrow_baskets = map(list, ["ab", "ac", "ab", "ax"])
    baskets = [
        all_items[:12],
        all_items[12:],
        *narrow_baskets,
        [],
        None,
        *([item] for item in all_items * 2),
    ]
    baskets_df = make_baskets_df(any_spark, baskets).selectExpr(
        "nullif(basket_id < 9, false)", "items"
    )
    baskets_df = baskets_df.toDF("basket_id", "items")
    mined = mine(baskets_df, Threshold(min_count=3), max_len=2)
    assert collect_supports(mined.itemsets) == brute.frequent(baskets, 3, 2)
    ordered_rows = order_baskets(baskets_df, mined.vocabulary.ranked).collect()
    assert sorted(sorted(row["items"]) for row in ordered_rows) == sorted(
        filter(None, baskets)
    )


def test_short_itemsets_with_large_vocabulary_are_decoded_by_broadcast_joins(spark):
    session = spark.newSession()
    session.conf.set(limits.LITERAL_BYTES.key, "0")
    itemsets_df = frequent_itemsets(
        make_baskets_df(session, SPARSE_BASKETS), Threshold(min_count=2), max_len=3
    )
    assert collect_supports(itemsets_df) == brute.frequent(SPARSE_BASKETS, 2, 3)
    assert (
        "collect_list"
        not in itemsets_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_mixed_dense_and_sparse_items_match_brute_force(spark):
    baskets = [
        [*(dense_items or ()), f"rare{i // 4}"]
        for i, dense_items in enumerate(DENSE_BASKETS * 20)
    ]
    mined = mine(make_baskets_df(spark, baskets), Threshold(min_count=4), max_len=3)
    assert not bitmaps.is_dense(mined.baskets)
    assert collect_supports(mined.itemsets) == brute.frequent(baskets, 4, 3)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    baskets=st.lists(st.lists(st.sampled_from("abcdef")), min_size=4, max_size=20),
    min_count=st.integers(1, 4),
    max_len=st.none() | st.integers(1, 4),
    strategy=st.sampled_from(["auto", *STRATEGIES]),
)
def test_arbitrary_baskets_match_brute_force(
    spark, baskets, min_count, max_len, strategy
):
    items_only_df = make_baskets_df(spark, baskets).drop("basket_id")
    itemsets_df = frequent_itemsets(
        items_only_df, Threshold(min_count=min_count), max_len, strategy=strategy
    )
    assert collect_supports(itemsets_df) == brute.frequent(baskets, min_count, max_len)


def test_no_itemsets_are_dropped_when_all_item_supports_tie(spark):
    baskets_df = make_baskets_df(spark, map(list, ["abde", "acde", "abce", "bcd"]))
    supports = collect_supports(
        frequent_itemsets(baskets_df, Threshold(0.25), max_len=4)
    )
    assert (len(supports), supports["a", "d", "e"], supports["b", "d"]) == (28, 2, 2)


@pytest.mark.parametrize(
    ("baskets", "threshold", "max_len"),
    [
        ([], Threshold(0.5), None),
        ([None, []], Threshold(0.5), None),
        ([["a", "b"]], Threshold(min_count=2), None),
        ([["a", "b"]], Threshold(0.5), 0),
    ],
)
def test_returns_empty_dataframe_when_no_itemsets_qualify(
    spark, baskets, threshold, max_len
):
    itemsets_df = frequent_itemsets(make_baskets_df(spark, baskets), threshold, max_len)
    assert itemsets_df.dtypes == [("items", "array<string>"), ("support", "bigint")]
    assert itemsets_df.isEmpty()


def test_max_len_bounds_search_in_wide_baskets(spark):
    baskets_df = make_baskets_df(spark, [[str(i) for i in range(40)]] * 2)
    assert (
        frequent_itemsets(baskets_df, Threshold(min_count=2), max_len=2).count()
        == 40 + 780
    )


def test_oversized_basket_is_counted_without_enumerating_subsets(spark):
    # Enumerating this basket would generate nearly two billion pairs.
    items = [str(i) for i in range(60_000)]
    triples = [items[start : start + 3] for start in range(0, len(items), 3)]
    itemsets_df = frequent_itemsets(
        make_baskets_df(spark, [items, *triples]), Threshold(min_count=2), 3
    )
    assert rows(itemsets_df.groupBy("support").count()) == [(2, 7 * len(triples))]


def test_duplicate_wide_baskets_are_enumerated_once(spark):
    # Enumerating every duplicate would generate ten billion triples.
    wide_expr = "transform(sequence(1, 100), number -> string(number))"
    baskets_df = spark.range(180_000).selectExpr(
        f"if(id % 3 = 0, {wide_expr}, array('x')) AS items"
    )
    itemsets_df = frequent_itemsets(
        baskets_df, Threshold(0.1), max_len=3, strategy="combinations"
    )
    assert rows(itemsets_df.groupBy("support").count()) == [
        (60_000, 166_750),
        (120_000, 1),
    ]


@pytest.mark.parametrize("n_wide", [2, 3])
def test_wide_baskets_are_fully_counted_below_and_at_min_count(cramped_spark, n_wide):
    baskets = [*SPARSE_BASKETS, *[EDGE_CASE_ITEMS] * n_wide]
    itemsets_df = frequent_itemsets(
        make_baskets_df(cramped_spark, baskets), Threshold(min_count=3), 3
    )
    assert collect_supports(itemsets_df) == brute.frequent(baskets, 3, 3)


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_weighted_supports_and_sums_match_brute_force(spark, strategy):
    values = [None, -7, 0, 3, 2**40]
    records = [(items, i % 4, values[i % 5]) for i, items in enumerate(DENSE_BASKETS)]
    weights, sums = Counter(), Counter()
    for items, weight, value in records:
        for subset in brute.subsets(items, 3):
            weights[subset] += weight
            sums[subset] += value or 0

    baskets_df = create_small_dataframe(
        spark, records, "items array<string>, times int, value long"
    )
    itemsets_df = frequent_itemsets(
        baskets_df, Threshold(0.4), 3, weight="times", sums=["value"], strategy=strategy
    )
    min_weight = 0.4 * sum(weight for _, weight, _ in records)
    assert rows(itemsets_df) == sorted(
        (" ".join(items), weight, sums[items])
        for items, weight in weights.items()
        if weight >= min_weight
    )


def test_collapsing_duplicate_baskets_preserves_supports(spark):
    collapsed_df = collapse_baskets(make_baskets_df(spark, SPARSE_BASKETS * 3))
    itemsets_df = frequent_itemsets(collapsed_df, Threshold(0.02), weight="weight")
    assert collect_supports(itemsets_df) == brute.frequent(
        SPARSE_BASKETS * 3, 0.02 * 3 * len(SPARSE_BASKETS)
    )


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_min_support_is_relative_to_group_size(spark, strategy):
    groups = {
        "large": SPARSE_BASKETS,
        "small": SPARSE_BASKETS[:20],
        None: DENSE_BASKETS,
    }
    records = [(store, items) for store, baskets in groups.items() for items in baskets]
    baskets_df = create_small_dataframe(
        spark, records, "store string, items array<string>"
    )
    itemsets_df = frequent_itemsets(
        baskets_df, Threshold(0.06), 3, by=["store"], strategy=strategy
    )
    assert rows(itemsets_df) == sorted(
        (store, " ".join(items), support, len(groups[store]))
        for store in ("large", "small")
        for items, support in brute.frequent(
            groups[store], 0.06 * len(groups[store]), 3
        ).items()
    )


@pytest.mark.parametrize("item", ["9", "unsold"])
def test_itemsets_containing_matches_filtered_full_result(spark, item):
    itemsets_df = itemsets_containing(
        make_baskets_df(spark, SPARSE_BASKETS), item, Threshold(0.02), max_len=3
    )
    all_supports = brute.frequent(SPARSE_BASKETS, 0.02 * len(SPARSE_BASKETS), 3)
    assert collect_supports(itemsets_df) == {
        items: count for items, count in all_supports.items() if item in items
    }


def test_item_combinations_are_counted_without_support_threshold(spark):
    combinations_df = count_item_combinations(
        make_baskets_df(spark, SPARSE_BASKETS), max_len=3
    )
    assert collect_supports(combinations_df) == brute.frequent(SPARSE_BASKETS, 1, 3)


def test_invalid_utf8_items_remain_distinct(spark):
    baskets_df = spark.range(5).selectExpr(
        "array('x', string(if(id < 2, X'E9', X'E8'))) AS items"
    )
    itemsets_df = frequent_itemsets(baskets_df, Threshold(min_count=2))
    assert rows(
        itemsets_df.selectExpr("transform(items, item -> hex(item))", "support")
    ) == [
        ("78", 5),
        ("78 E8", 3),
        ("78 E9", 2),
        ("E8", 3),
        ("E9", 2),
    ]


def test_task_retries_do_not_change_supports(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this executor is gone")

    baskets_df = make_baskets_df(spark, SPARSE_BASKETS)
    flaky_df = baskets_df.mapInArrow(fail_first_attempt, baskets_df.schema)
    itemsets_df = frequent_itemsets(flaky_df, Threshold(0.02), max_len=3)
    assert collect_supports(itemsets_df) == brute.frequent(
        SPARSE_BASKETS, 0.02 * len(SPARSE_BASKETS), 3
    )


@pytest.mark.parametrize("k", [3, 400, 10_000])
def test_top_k_breaks_ties_lexicographically(spark, k):
    # The most frequent items never co-occur, so the initial threshold estimate is too high.
    baskets = [*SPARSE_BASKETS, *([f"alone{i % 4}"] for i in range(400))]
    all_supports = brute.frequent(baskets, 1, 3)
    ranked = sorted(
        (-count, " ".join(items))
        for items, count in all_supports.items()
        if len(items) > 1
    )
    top_k_df = mine_top_k_itemsets(make_baskets_df(spark, baskets), k, max_len=3)
    assert rows(top_k_df, "rank", "items", "support") == [
        (rank, text, -neg_support)
        for rank, (neg_support, text) in enumerate(ranked[:k], start=1)
    ]


def test_top_k_counts_duplicate_wide_baskets(spark):
    baskets_df = make_baskets_df(spark, [list("abcdefghijkl")] * 4 + [list("kl")])
    assert rows(mine_top_k_itemsets(baskets_df, 3, 3)) == [
        ("a b", 4, 2),
        ("a b c", 4, 3),
        ("k l", 5, 1),
    ]


def test_high_utility_itemset_is_found_when_no_subset_qualifies(spark):
    sales = [(1, "a", 15), (1, "a", 5), (1, "b", 20), (1, "c", 20), (2, "d", 40)]
    sales_df = create_small_dataframe(
        spark, sales, "basket_id long, item string, utility long"
    )
    itemsets_df = mine_high_utility_itemsets(sales_df, Fraction(3, 5), max_len=3)
    assert rows(itemsets_df) == [("a b c", 1, 60)]
