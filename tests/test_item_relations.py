"""Test the item hierarchy and significant pairs against hand calculations and exact arithmetic."""

from __future__ import annotations

import math
from fractions import Fraction

import pytest

from basketweave.operators.hierarchy import derive_hierarchy, get_hierarchy_edges
from basketweave.operators.significance import find_significant_pairs, with_log_p_value
from basketweave.queries.network import significant_tag_pairs
from basketweave.sources.tables import create_small_dataframe
from tests.support import brute
from tests.support.results import make_baskets_df, rows, read_table_rows


def exact_p_value(smaller_support, larger_support, support, n):
    overlaps = range(support, smaller_support + 1)
    tail_count = sum(
        math.comb(larger_support, k)
        * math.comb(n - larger_support, smaller_support - k)
        for k in overlaps
    )
    return Fraction(tail_count, math.comb(n, smaller_support))


def log(p):
    return math.log(p.numerator) - math.log(p.denominator)


def assert_significant_pairs(result_df, baskets, fdr):
    counts = brute.frequent(baskets, 1, 2)
    n_tests = math.comb(sum(len(items) == 1 for items in counts), 2)
    ranked_pairs = sorted(
        (
            exact_p_value(
                *sorted(counts[item,] for item in items), support, len(baskets)
            ),
            *items,
            support,
        )
        for items, support in counts.items()
        if len(items) == 2
    )
    cutoff = max(
        rank
        for rank, (p, *_) in enumerate(ranked_pairs, 1)
        if p <= fdr * rank / n_tests
    )
    expected = {tuple(pair): log(p) for p, *pair in ranked_pairs[:cutoff]}
    assert {row[:3]: row.log_p for row in result_df.collect()} == pytest.approx(
        expected, rel=1e-10
    )


def test_hierarchy_resolves_long_chain_to_root(any_spark):
    chain = list("abcdef")
    baskets = [
        chain,
        chain,
        ["x", "y"],
        ["x", "y", "y"],
        ["x"],
        ["x"],
        ["y", "once"],
        [],
        None,
    ]
    hierarchy_df = derive_hierarchy(
        make_baskets_df(any_spark, baskets).selectExpr("1 basket_id", "items")
    )
    assert rows(hierarchy_df) == [
        *(
            (item, 2, [None, *chain][depth], "a", depth, 2)
            for depth, item in enumerate(chain)
        ),
        ("once", 1, None, "once", 0, 1),
        ("x", 4, None, "x", 0, 5),
        ("y", 3, "x", "x", 1, 3),
    ]
    assert rows(get_hierarchy_edges(hierarchy_df)) == [
        *zip(chain[1:], chain),
        ("y", "x"),
    ]


@pytest.mark.parametrize("n", [3000, 10**12])
def test_log_p_is_accurate_from_chance_level_to_beyond_double_underflow(spark, n):
    cases = [
        (1, 1, 1),
        (2, 21, 1),
        (21, 22, 21),
        (300, 300, 300),
        (300, 1500, 151),
        (9, 2990, 9),
    ]
    result_df = with_log_p_value(
        create_small_dataframe(spark, cases, "fewer long, more long, support long"), n
    )
    expected = {counts: log(exact_p_value(*counts, n)) for counts in cases}
    assert {row[:3]: row.log_p for row in result_df.collect()} == pytest.approx(
        expected, rel=1e-10
    )


def test_significant_tag_pairs_match_exact_arithmetic(spark, sample_tables):
    posts = [
        brute.tokens(row["line"]) for row in read_table_rows(sample_tables, "tag_lines")
    ]
    assert_significant_pairs(significant_tag_pairs(spark, sample_tables), posts, 0.01)


def test_detects_injected_pairs_in_random_baskets(cramped_spark):
    baskets = [*brute.random_baskets(1, 200, "abcdefgh", 5), *[["x", "y"]] * 3, None]
    result_df = find_significant_pairs(make_baskets_df(cramped_spark, baskets), 0.05)
    assert_significant_pairs(result_df, baskets, 0.05)
