"""Tests for basket sharing: sensitive itemsets are hidden and all other data is preserved."""

from __future__ import annotations

from bisect import bisect
from itertools import combinations

import pytest

from basketweave.jobs import release
from basketweave.models.generator import BasketGenerator
from basketweave.operators.hiding import hide_itemsets
from basketweave.operators.threshold import Threshold
from basketweave.plans.limits import TASK_BYTES
from basketweave.queries import sharing
from basketweave.sources.files import Location
from tests.support import brute
from tests.support.results import (
    make_baskets_df,
    read_part_lines,
    rows,
    read_table_rows,
)


def assert_hidden_without_excess_removals(before, after, itemsets, min_count):
    """Assert that all itemsets have support below ``min_count`` and every removal was needed.

    ``before`` maps basket IDs to items; ``after`` holds (ID, retained items, removed items) rows.
    """
    assert sorted(basket_id for basket_id, _, _ in after) == sorted(before)
    released = [set(retained) for _, retained, _ in after]
    supports = {
        items: sum(map(items.issubset, released)) for items in map(frozenset, itemsets)
    }
    assert max(supports.values()) == min_count - 1
    itemsets_at_limit = [
        items for items, support in supports.items() if support == min_count - 1
    ]
    for basket_id, retained, removed in after:
        assert sorted([*retained, *removed]) == sorted(set(before[basket_id] or ()))
        assert all(
            any(items - set(retained) == {item} for items in itemsets_at_limit)
            for item in removed
        )


def test_hides_sensitive_itemsets_in_receipts(spark, training_tables):
    lines = read_table_rows(training_tables, "basket_lines")
    before = {row["line_id"]: brute.tokens(row["line"]) for row in lines}
    watchlist = (
        set(brute.tokens(row["line"]))
        for row in read_table_rows(training_tables, "watch_sets")
    )
    result_rows = sharing.hide_sensitive_itemsets(spark, training_tables).collect()
    after = [
        (basket_id, brute.tokens(retained), brute.tokens(removed))
        for basket_id, retained, removed in result_rows
    ]
    itemsets = [items for items in watchlist if len(items) > 1]
    assert_hidden_without_excess_removals(
        before, after, itemsets, Threshold(0.002).count(len(lines))
    )


@pytest.mark.parametrize(("session", "min_count"), [("spark", 1), ("cramped_spark", 4)])
def test_hides_overlapping_itemsets_in_released_files(
    request, tmp_path, session, min_count
):
    spark = request.getfixturevalue(session)
    baskets = [*brute.random_baskets(3, 40, "abcde", 6), *[list("abcd")] * 20, None]
    itemsets = [list(items) for items in ("ab", "ba", "bc", "ac", "abd", "ez")]
    input_dfs = make_baskets_df(spark, baskets), make_baskets_df(spark, itemsets)
    released_df = release.release_baskets(
        *input_dfs, Threshold(min_count=min_count), f"{tmp_path}/out"
    )
    after = released_df.select("basket_id", "items", "removed").collect()
    assert_hidden_without_excess_removals(
        dict(enumerate(baskets)), after, itemsets, min_count
    )
    lines = read_part_lines(tmp_path / "out" / "baskets")
    assert sorted(lines) == sorted(" ".join(retained) for _, retained, _ in after)


def test_batches_share_itemset_support_budget_and_size_estimate_stays_bounded(spark):
    session = spark.newSession()
    session.conf.set(TASK_BYTES.key, "4000")
    baskets = brute.random_baskets(5, 150, "abcdef", 7)
    itemsets = [
        list(items) for length in (2, 3) for items in combinations("abcdef", length)
    ]
    input_dfs = make_baskets_df(session, baskets), make_baskets_df(
        session, itemsets[3:]
    )
    sanitized_df = hide_itemsets(*input_dfs, Threshold(min_count=12))
    after = sanitized_df.select("basket_id", "items", "removed").collect()
    assert_hidden_without_excess_removals(
        dict(enumerate(baskets)), after, itemsets[3:], 12
    )
    estimated_bytes = (
        sanitized_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert len(str(estimated_bytes)) < 30


def test_release_is_not_published_if_sensitive_itemset_is_still_frequent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        release, "hide_itemsets", lambda baskets, sets, threshold: baskets
    )
    baskets_df = make_baskets_df(spark, [["a", "b"]] * 2)
    with pytest.raises(RuntimeError, match="still frequent"):
        release.release_baskets(
            baskets_df, baskets_df, Threshold(min_count=2), f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()


def patterns(baskets):
    min_count = len(baskets) / 200
    frequent_items = {item for (item,) in brute.frequent(baskets, min_count, 1)}
    itemsets = brute.frequent(
        (basket & frequent_items for basket in baskets), min_count, 3
    )
    return {pattern for pattern in itemsets if len(pattern) > 1}


def test_synthetic_receipts_resemble_real_receipts_without_copying(
    spark, training_tables
):
    lines = read_table_rows(training_tables, "basket_lines")
    real = [frozenset(brute.tokens(row["line"])) for row in lines]
    result_rows = sharing.synthesize_baskets(spark, training_tables).collect()
    synthetic = [frozenset(brute.tokens(line)) for _, line in result_rows]
    assert sorted(basket_id for basket_id, _ in result_rows) == list(
        range(1, len(real) + 1)
    )
    assert set().union(*synthetic) <= set().union(*real)

    real_patterns = patterns(real)
    synthetic_patterns = patterns(synthetic)
    assert len(real_patterns & synthetic_patterns) >= 0.8 * max(
        len(real_patterns), len(synthetic_patterns)
    )
    real_sizes = sorted(map(len, real))
    synthetic_sizes = sorted(map(len, synthetic))
    for size in {*real_sizes, *synthetic_sizes}:
        cumulative_diff = bisect(real_sizes, size) - bisect(synthetic_sizes, size)
        assert abs(cumulative_diff) <= 0.05 * len(real)
    large_baskets = [basket for basket in synthetic if len(basket) >= 12]
    assert sum(map(set(real).__contains__, large_baskets)) <= 0.01 * len(large_baskets)


def test_generation_is_deterministic_for_saved_model_and_seed(
    spark, cramped_spark, tmp_path
):
    training_df = make_baskets_df(spark, [["a", "b"], ["b", "a", "a", None], None] * 5)
    fitted_model = BasketGenerator.fit(training_df, 0.1, f"{tmp_path}/model")
    loaded_model = BasketGenerator(Location(cramped_spark, fitted_model.folder.path))
    generated_rows = rows(fitted_model.generate(5000, seed=7))
    assert {line for _, line in generated_rows} == {"", "a b"}
    assert rows(loaded_model.generate(5000, seed=7)) == generated_rows
    assert rows(fitted_model.generate(5000, seed=8)) != generated_rows
