"""Compare estimates with exact results on inputs large enough for the sketches to be lossy."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql.functions import broadcast, expr

from basketweave import Threshold, frequent_itemsets
from basketweave.operators import sketches
from basketweave.plans.limits import BROADCAST_BYTES
from basketweave.plans.measured import checkpoint
from basketweave.queries import estimates
from tests.support import brute
from tests.support.results import (
    make_baskets_df,
    rows,
    collect_supports,
    read_table_rows,
)

DIVISORS = [2, 3, 5, 7, 1009]


def make_divisor_baskets(spark, n_baskets):
    """Build baskets with known supports: basket ``n`` contains the ``DIVISORS`` that divide it."""
    items_sql = ", ".join(
        f"if(id % {divisor} = 0, '{divisor}', NULL)" for divisor in DIVISORS
    )
    ids_df = spark.range(1, n_baskets + 1)
    return ids_df.selectExpr(
        "id AS basket_id", f"array_compact(array({items_sql})) AS items"
    )


def test_sampled_estimates_stay_within_error_bound(spark):
    baskets = make_divisor_baskets(spark, 60_000)
    error = 0.03
    exact = collect_supports(frequent_itemsets(baskets, Threshold(min_count=1), 3))
    shares = {items: support / 60_000 for items, support in exact.items()}
    actual = collect_supports(
        sketches.estimate_frequent_itemsets(baskets, 0.1, 3, error), "share_estimate"
    )
    assert any(estimate != shares[items] for items, estimate in actual.items())
    assert all(
        abs(estimate - shares[items]) <= error for items, estimate in actual.items()
    )
    assert {
        items for items, share in shares.items() if share >= 0.1 + error
    } <= actual.keys()


def test_small_table_is_mined_without_sampling(spark, odd_tables):
    records = [
        brute.tokens(record["line"])
        for record in read_table_rows(odd_tables, "trait_lines")
    ]
    assert rows(estimates.approx_itemsets(spark, odd_tables)) == sorted(
        (" ".join(items), len(items), support / len(records))
        for items, support in brute.frequent(records, 0.1 * len(records), 4).items()
    )


def test_reach_counts_distinct_owners(spark):
    owner_sql = "CASE WHEN basket_id % 7 = 0 THEN NULL WHEN basket_id % 3 = 0 THEN 0 ELSE basket_id END"
    baskets = make_divisor_baskets(spark, 84_000).selectExpr(
        "*", f"{owner_sql} AS owner"
    )
    reach = collect_supports(
        sketches.estimate_itemset_reach(baskets, "owner", Threshold(0.1), 2), "reach"
    )
    assert (reach["7",], reach["3",], reach["2", "3"]) == (0, 1, 1)
    assert reach["2",] == pytest.approx(84_000 / 2 * 6 / 7 * 2 / 3, rel=0.03)


def test_reach_unions_owners_of_merged_wide_baskets(spark):
    items_sql = "transform(sequence(id % 2, 11), number -> string(number)) AS items"
    baskets = spark.range(40).selectExpr(items_sql, "id % 10 AS owner")
    reach = collect_supports(
        sketches.estimate_itemset_reach(baskets, "owner", Threshold(0.5), 2), "reach"
    )
    assert (reach["0", "1"], reach["1", "2"]) == (5, 10)


def test_estimates_distinct_shoppers_per_itemset(spark, odd_tables):
    shoppers_by_itemset = {}
    for receipt in read_table_rows(odd_tables, "basket_lines"):
        for items in brute.subsets(brute.tokens(receipt["line"]), 3):
            shoppers_by_itemset.setdefault(" ".join(items), []).append(
                receipt["shopper_id"]
            )
    assert rows(estimates.approx_itemset_shoppers(spark, odd_tables)) == [
        (
            itemset,
            len(shopper_ids),
            pytest.approx(len({*shopper_ids} - {None}), rel=0.05),
        )
        for itemset, shopper_ids in sorted(shoppers_by_itemset.items())
        if len(shopper_ids) >= 2
    ]


def test_mining_size(spark, sample_tables):
    for stats in estimates.approx_mining_size(spark, sample_tables).collect():
        lines = read_table_rows(sample_tables, stats["dataset"])
        baskets = [set(brute.tokens(row["line"])) for row in lines]
        itemset_lengths = [len(items) for items in brute.frequent(baskets, 1, 2)]
        widths = sorted(map(len, baskets))
        assert stats["pair_occurrences"] == sum(math.comb(width, 2) for width in widths)
        assert stats["items_estimate"] == pytest.approx(
            itemset_lengths.count(1), rel=0.03
        )
        assert stats["pairs_estimate"] == pytest.approx(
            itemset_lengths.count(2), rel=0.03
        )
        assert stats["width_p50"] == widths[math.ceil(0.5 * len(widths)) - 1]
        assert stats["width_p99"] == widths[math.ceil(0.99 * len(widths)) - 1]


def test_estimates_supports_from_bounded_size_sketches(spark):
    n_baskets = 300_000
    sketches_df = sketches.build_support_sketches(
        make_divisor_baskets(spark, n_baskets)
    )
    assert sketches_df.selectExpr("max(length(sketch))").first()[0] < 40_000

    itemsets = [
        ["2"],
        ["2", "3"],
        ["3", "2", "2"],
        ["2", "5", "7"],
        ["1009"],
        ["2", "unsold"],
        [],
    ]
    estimates_df = sketches.estimate_supports(
        sketches_df, make_baskets_df(spark, itemsets)
    )
    actual = [estimate for _, estimate in rows(estimates_df, "basket_id", "estimate")]
    assert (len(actual), actual[1], actual[4], actual[5]) == (
        6,
        actual[2],
        n_baskets // 1009,
        0,
    )
    for items, estimate in zip(itemsets[:4], actual):
        support = n_baskets // math.prod(map(int, set(items)))
        assert abs(estimate - support) <= 0.08 * math.sqrt(support * n_baskets / 2)


def test_watch_set_supports_are_exact_for_rare_items(spark, odd_tables):
    receipts = [
        brute.tokens(row["line"]) for row in read_table_rows(odd_tables, "basket_lines")
    ]
    watch_sets = read_table_rows(odd_tables, "watch_sets")
    assert rows(estimates.approx_watch_set_supports(spark, odd_tables)) == [
        (watch["watch_id"], len(items), brute.support(receipts, items))
        for watch in watch_sets
        if (items := set(brute.tokens(watch["line"])))
    ]


def measure_shuffle_bytes(spark, action):
    """Run an action and return its result and the total size of its shuffle files in bytes.

    File sizes are polled while the action runs, before Spark cleans the files up.
    """
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = list(map(Path, disk_manager.localDirsString()))

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    existing_files, sizes = list_shuffle_files(), {}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.05).not_done:
            for path in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
    return future.result(), sum(sizes.values())


def test_sketches_over_broadcast_limit_are_not_shuffled_per_itemset(spark):
    session = spark.newSession()
    digits_sql = "array(id % 30, id div 30 % 30, id div 900 % 30)"
    baskets = session.range(54_000).selectExpr(
        "id AS basket_id", f"CAST({digits_sql} AS array<string>) AS items"
    )
    sketches_df = checkpoint(sketches.build_support_sketches(baskets))
    sketch_bytes = sketches_df.selectExpr("sum(length(sketch))").first()[0]
    session.conf.set(BROADCAST_BYTES.key, str(sketch_bytes * 5 // 6))
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    items = list(map(str, range(30)))
    itemsets = [
        items[:5],
        *(list(subset) for n in (1, 2, 3) for subset in combinations(items, n)),
    ]
    itemsets_df = make_baskets_df(session, itemsets)

    actual, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: rows(
            sketches.estimate_supports(sketches_df, itemsets_df),
            "basket_id",
            "estimate",
        ),
    )
    joined_df = itemsets_df.selectExpr("basket_id", "explode(items) item").join(
        broadcast(sketches_df), "item"
    )
    intersection_estimate = expr(
        "theta_sketch_estimate(theta_intersection_agg(sketch))"
    )
    assert actual == rows(joined_df.groupBy("basket_id").agg(intersection_estimate))
    assert 0 < shuffle_bytes / len(itemsets) < sketch_bytes / len(items) / 4
