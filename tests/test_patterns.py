"""Tests for operators built on itemsets: containment, summaries, rules, sequences and graphs."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from basketweave import Threshold, mine
from basketweave.operators import (
    bitmaps,
    comparisons,
    containment,
    graph,
    rules,
    sequences,
    summaries,
    taxonomy,
)
from basketweave.operators.vocabulary import encode_baskets
from basketweave.plans.limits import TASK_BYTES
from basketweave.sources.tables import create_small_dataframe
from tests.support import brute
from tests.support.results import make_baskets_df, rows
from tests.support.tables import EDGE_CASE_ITEMS
from tests.support.work import new_session_with_limit, measure_max_stage_tasks

SPARSE_BASKETS = [*brute.random_baskets(3, 120, EDGE_CASE_ITEMS, 6), None, []]
DENSE_BASKETS = [*brute.random_baskets(4, 150, EDGE_CASE_ITEMS[:9], 40), None, []]


def test_support_is_computed_for_itemsets_of_any_length_or_frequency(any_spark):
    baskets = [*SPARSE_BASKETS, EDGE_CASE_ITEMS]
    itemsets = [
        *SPARSE_BASKETS[:30],
        ["9", "9"],
        ["9"],
        ["9", "unsold"],
        EDGE_CASE_ITEMS,
    ]
    supports_df = containment.compute_itemset_supports(
        make_baskets_df(any_spark, baskets).drop("basket_id"),
        make_baskets_df(any_spark, itemsets),
    )
    assert rows(supports_df, "basket_id", "support") == [
        (i, brute.support(baskets, items)) for i, items in enumerate(itemsets) if items
    ]


def test_support_counting_parallelism_scales_with_pair_lookups(spark):
    session = new_session_with_limit(spark, TASK_BYTES, 50_000)
    items = [str(i) for i in range(50)]
    baskets = [items[i % 10 :] for i in range(60)]
    itemsets = [items[start : start + 1 + start % 6] for start in range(50)]
    baskets_df = make_baskets_df(session, baskets).selectExpr(
        "nullif(basket_id % 10, 0) store", "items"
    )

    def compute_supports(**options):
        n_stores = expr("count(DISTINCT store) AS n_stores")
        itemsets_df = make_baskets_df(session, itemsets)
        return rows(
            containment.compute_itemset_supports(
                baskets_df, itemsets_df, n_stores, **options
            ).drop("items")
        )

    actual, n_tasks = measure_max_stage_tasks(spark, compute_supports)
    assert actual == [
        (start, 6 * min(start + 1, 10), min(start, 9)) for start in range(50)
    ]
    assert n_tasks >= 9
    assert compute_supports(cluster_by=["store"]) == actual


@pytest.mark.parametrize(
    "baskets", [SPARSE_BASKETS, DENSE_BASKETS], ids=["sparse", "dense"]
)
def test_baskets_are_scored_by_contained_itemsets(spark, baskets):
    mined = mine(make_baskets_df(spark, baskets), Threshold(min_count=4), max_len=3)
    assert bitmaps.is_dense(mined.baskets) == (baskets is DENSE_BASKETS)
    index = containment.SetIndex(mined.coded)
    supports = brute.frequent(baskets, 4, 3)
    matched_supports = [
        [supports[subset] for subset in brute.subsets(items, 3) if subset in supports]
        for items in baskets
    ]
    for agg_func in (sum, min):
        scores_df = containment.score_baskets(
            mined.baskets, index, "support", agg_func.__name__
        )
        assert rows(scores_df) == [
            (basket_id, len(values), agg_func(values) if values else None)
            for basket_id, values in enumerate(matched_supports)
        ]


def test_deduplicated_baskets_keep_weights_in_threshold_sweep_and_distribution(spark):
    wide_basket = list("abcdefghijkl")
    sales = (
        [(1, wide_basket)] * 5
        + [(2, wide_basket)] * 2
        + [(2, ["a", "b"]), (2, ["z"]), (3, [])]
    )
    baskets_df = create_small_dataframe(spark, sales, "store long, items array<string>")
    assert encode_baskets(baskets_df, Threshold(0.5)).without_copies.table.rows == 3

    sweep_df = comparisons.sweep_thresholds(baskets_df, [0.5, 0.8], max_len=2)
    assert rows(sweep_df, "min_count", "n_items", "n_itemsets", "n_covered") == [
        (5, 1, 12, 8),
        (5, 2, 66, 8),
        (8, 1, 2, 8),
        (8, 2, 1, 8),
    ]
    distribution_df = comparisons.compute_itemset_distribution(
        baskets_df, "store", Threshold(0.7), max_len=2
    )
    assert rows(distribution_df)[1:3] == [
        ("a b", 8, 2, 2, 1, 5),
        ("a c", 7, 2, 1, 1, 5),
    ]


def test_duplicate_wide_baskets_each_get_recommendations_and_scores(cramped_spark):
    wide_basket = list("abcdefghijkl")
    baskets = [wide_basket] * 6 + [wide_basket[1:]] * 2 + [[]]
    mined = mine(make_baskets_df(cramped_spark, baskets), Threshold(0.5), max_len=2)
    assert mined.baskets.are_wide
    assert rows(rules.recommend(mined, 0.5, count=3)) == [
        (6, "a", 0.75, 1),
        (7, "a", 0.75, 1),
    ]
    index = containment.SetIndex(mined.coded)
    scores_df = containment.score_baskets(mined.baskets, index, "support", "min")
    assert [row[1:] for row in rows(scores_df)] == [(78, 6)] * 6 + [(66, 8)] * 2 + [
        (0, None)
    ]


@pytest.mark.parametrize(
    ("baskets", "n_picks"), [(DENSE_BASKETS, 6), ([["a", "b"], ["a"], None], 10)]
)
def test_greedy_cover(spark, baskets, n_picks):
    candidates = brute.frequent(baskets, 0.2 * len(baskets), 4)
    cells = {items: set() for items in candidates}
    for basket_id, basket in enumerate(baskets):
        for items in cells.keys() & brute.subsets(basket, 4):
            cells[items].update((basket_id, item) for item in items)
    covered, expected = set(), []
    while len(expected) < n_picks:
        best = min(
            cells, key=lambda items: (-len(cells[items] - covered), " ".join(items))
        )
        if cells[best] <= covered:
            break
        gain = len(cells[best] - covered)
        expected.append((len(expected) + 1, " ".join(best), candidates[best], gain))
        covered |= cells[best]

    mined = mine(make_baskets_df(spark, baskets), Threshold(0.2), max_len=4)
    assert rows(summaries.select_greedy_cover(mined, n_picks)) == expected


def compute_description_length(baskets, patterns):
    """Return each pattern's usage count and the total bits to encode the baskets and code table."""
    usages = Counter()
    for uncovered in map(set, baskets):
        for pattern in patterns:
            if uncovered >= set(pattern):
                uncovered -= set(pattern)
                usages[pattern] += 1
        usages.update(uncovered)
    n_codes = usages.total()
    n_items = len({item for basket in baskets for item in basket})
    data_bits = sum(usage * math.log2(n_codes / usage) for usage in usages.values())
    table_bits = math.log2(n_items + 1) * sum(len(pattern) + 1 for pattern in patterns)
    return [usages[pattern] for pattern in patterns], data_bits + table_bits


@pytest.mark.parametrize(("n_others", "min_count"), [(0, 16), (40, 16), (4200, 2)])
def test_compression_recovers_known_patterns_and_reports_description_length(
    spark, n_others, min_count
):
    known_patterns = ["abcd", "efg", "abcdefg", "ah", ""]
    baskets = [[*known_patterns[i % 5], "xyz"[i % 3]] for i in range(150)] + [[]]
    baskets += [[f"twice{i // 2}", f"once{i}"] for i in range(2 * n_others)]
    baskets_df = make_baskets_df(spark, baskets)
    patterns_df = summaries.mine_compressing_patterns(
        baskets_df, Threshold(None, min_count)
    )
    pattern_rows = sorted(patterns_df.collect())
    patterns = [tuple(row["items"]) for row in pattern_rows]
    assert n_others > 40 or list(map("".join, patterns[:2])) == ["abcd", "efg"]
    assert all(row["bits_saved"] > 0 for row in pattern_rows)

    usages, bits = compute_description_length(baskets, patterns)
    assert [row["usage"] for row in pattern_rows] == usages
    assert pattern_rows[-1]["total_bits"] == pytest.approx(bits)
    candidates = {
        items: n
        for items, n in brute.frequent(baskets, min_count).items()
        if len(items) > 1
    }
    assert all(
        compute_description_length(baskets, [*patterns, itemset])[1] > bits
        for itemset in brute.closed_itemsets(candidates)
    )


def test_long_saved_itemset_yields_rules_only_when_both_sides_are_listed(spark):
    items = [f"{i:02}" for i in range(40)]
    itemsets = [(items, 6), (items[:25], 10), (items[25:], 20), (items[:1], 7)]
    rules_df = rules.generate_rules_from_splits(
        create_small_dataframe(spark, itemsets, "items array<string>, support long"),
        0.5,
    )
    assert rows(rules_df, "antecedent", "consequent", "confidence") == [
        (" ".join(items[:25]), " ".join(items[25:]), 0.6)
    ]


def test_sequences_of_any_length_require_strictly_increasing_visit_times(spark):
    baskets = brute.random_baskets(6, 90, "abc", 2)
    visits = [(i % 9, i % 7, items) for i, items in enumerate(baskets)]

    def has_sequence(shopper_id, sequence):
        last_day = -1
        for item in sequence:
            later_days = (
                day
                for shopper, day, items in visits
                if shopper == shopper_id and day > last_day and item in items
            )
            last_day = min(later_days, default=math.inf)
        return last_day < math.inf

    candidates = [seq for length in (2, 3, 4) for seq in product("abc", repeat=length)]
    supports = {
        " ".join(seq): sum(has_sequence(shopper_id, seq) for shopper_id in range(9))
        for seq in candidates
    }
    null_key_visits = [(None, 1, ["a"]), (1, None, ["a"])]
    visits_df = create_small_dataframe(
        spark, visits + null_key_visits, "shopper long, day long, items array<string>"
    )
    sequences_df = sequences.mine_frequent_sequences(
        visits_df, "shopper", "day", Threshold(0.4), max_len=4
    )
    assert rows(sequences_df) == sorted(
        (seq, count) for seq, count in supports.items() if count >= 4
    )


def test_sequence_mining_splits_skewed_shopper_across_tasks(cramped_spark):
    early_items = list("abcdefghij")
    late_items = list("hijklmnopq")
    visits = [(1, 1, early_items), (1, 2, late_items), (2, 1, ["a"]), (2, 2, ["q"])]
    visits_df = create_small_dataframe(
        cramped_spark, visits, "shopper long, day long, items array<string>"
    )
    sequences_df = sequences.mine_frequent_sequences(
        visits_df, "shopper", "day", Threshold(min_count=1), max_len=2
    )
    expected_sequences = map(" ".join, product(early_items, late_items))
    assert rows(sequences_df) == [
        (seq, 1 + (seq == "a q")) for seq in expected_sequences
    ]


def test_ancestor_pairs_handle_long_chains_and_cycles(spark):
    edges = [*zip("abcdef", "bcdefg"), ("g", "f"), ("a", "b"), ("z", None)]
    ancestors_df = taxonomy.build_ancestor_pairs(
        create_small_dataframe(spark, edges, "child string, parent string")
    ).frame
    chain_pairs = [
        (node, ancestor)
        for node, ancestor in product("abcdefg", repeat=2)
        if node < ancestor
    ]
    assert rows(ancestors_df) == sorted(
        [*chain_pairs, ("f", "f"), ("g", "f"), ("g", "g")]
    )


def test_each_long_chain_is_one_connected_component(spark):
    edges_df = (
        spark.range(999)
        .where("id != 599")
        .selectExpr("id AS item_1", "id + 1 AS item_2")
    )
    component_stats_df = (
        graph.connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
    )
    assert rows(component_stats_df.drop("component")) == [(0, 600), (600, 400)]


def test_centrality_sums_to_one_and_ranks_hub_highest(spark):
    baskets = [["hub", spoke] for spoke in "aabbcc"] + [["a", "alone"]]
    encoded_baskets = encode_baskets(
        make_baskets_df(spark, baskets), Threshold(min_count=2)
    )
    scores = dict(
        rows(
            graph.compute_item_centrality(encoded_baskets, iterations=3),
            "item",
            "score",
        )
    )
    assert sum(scores.values()) == pytest.approx(1)
    assert max(scores, key=scores.get) == "hub"
    assert "alone" not in scores
