"""Compare analyses with plain Python reference implementations, without SQL on either side."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, pairwise, permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketweave.jobs import saved_files
from basketweave.queries import catalog
from basketweave.queries.datasets import FIRST_TEST_DAY
from basketweave.sources.tables import read_table
from tests.support import brute
from tests.support.results import sort_rows, rows, read_table_rows

ANALYSES = catalog.discover_analyses()
TRAIN_TEST_CUTOFF = datetime.fromisoformat(FIRST_TEST_DAY)
format_items = " ".join


def read_rows_with_items(folder, name):
    return [
        {**row, "items": brute.tokens(row["line"])}
        for row in read_table_rows(folder, name)
    ]


def supports_in(table):
    """Return a function that counts the rows containing a given itemset."""
    row_ids_by_item = defaultdict(set)
    for row_id, row in enumerate(table):
        for item in row["items"]:
            row_ids_by_item[item].add(row_id)
    return lambda items: len(
        set.intersection(*(row_ids_by_item[item] for item in items))
    )


def mined(table, min_support, max_len, least=1):
    """Mine frequent itemsets level by level and return their support counts.

    Only frequent itemsets are extended, since some receipts have too many subsets to enumerate.
    """
    singletons = brute.frequent(
        (row["items"] for row in table), max(least, min_support * len(table)), 1
    )
    count_support, frequent, level = supports_in(table), dict(singletons), singletons
    for _ in range(max_len - 1):
        candidates = (
            items + item for items in level for item in singletons if items[-1:] < item
        )
        counts = ((items, count_support(items)) for items in candidates)
        level = {
            items: n for items, n in counts if n >= max(least, min_support * len(table))
        }
        frequent |= level
    return frequent


def rules(supports):
    """Yield (antecedent, consequent, support, confidence) for rules with confidence >= 0.5."""
    for items, support in supports.items():
        for antecedent in filter(None, brute.immediate_subsets(items)):
            if 2 * support >= supports[antecedent]:
                yield antecedent, (
                    set(items) - set(antecedent)
                ).pop(), support, support / supports[antecedent]


def parse_pattern(line):
    match = re.fullmatch(
        r"\[([^ \t\n\r\f]+(?:, [^ \t\n\r\f]+)*)\] : \t([0-9]{1,18})", line or ""
    )
    return match and (tuple(sorted(set(match[1].split(", ")))), int(match[2]))


@pytest.fixture
def check(spark, sample_tables):
    """Return a helper that asserts an analysis produces the expected, non-empty result."""

    def assert_analysis_rows(name, columns, expected, folder=sample_tables):
        actual, expected = rows(ANALYSES[name](spark, folder), *columns.split()), list(
            expected
        )
        assert expected
        assert actual == [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in sort_rows(expected)
        ]

    return assert_analysis_rows


@pytest.fixture(scope="module")
def receipts(sample_tables):
    return read_rows_with_items(sample_tables, "basket_lines")


@pytest.fixture(scope="module")
def records(sample_tables):
    return read_rows_with_items(sample_tables, "trait_lines")


@pytest.fixture(scope="module")
def tag_supports(sample_tables):
    return brute.frequent(
        (post["items"] for post in read_rows_with_items(sample_tables, "tag_lines")),
        1,
        2,
    )


@pytest.fixture(scope="module")
def saved(sample_tables):
    """Return the maximum saved support of each itemset, grouped by run ID."""
    supports_by_run = defaultdict(dict)
    for row in read_table_rows(sample_tables, "pattern_lines"):
        if parsed := parse_pattern(row["line"]):
            run_supports = supports_by_run[row["run_id"]]
            run_supports[parsed[0]] = max(parsed[1], run_supports.get(parsed[0], 0))
    return supports_by_run


@pytest.fixture(scope="module")
def runs_by_dataset(sample_tables):
    grouped_runs = defaultdict(list)
    runs = read_table_rows(sample_tables, "past_runs")
    for run in sorted(runs, key=lambda run: (run["started_at"], run["run_id"])):
        grouped_runs[run["dataset"]].append(run)
    return grouped_runs


def test_condensed_representations(check, records, tmp_path):
    # Drop half the traits, since brute force enumerates every subset of every record.
    traits = sorted({item for record in records for item in record["items"]})[::2]
    baskets = [
        [item for item in record["items"] if item in traits] for record in records
    ]
    table = pa.table(
        {"record_id": range(len(baskets)), "line": map(format_items, baskets)}
    )
    pq.write_table(table, tmp_path / "trait_lines.parquet")

    frequent, border_frequent = (
        brute.frequent(baskets, share * len(baskets)) for share in (0.15, 0.2)
    )
    non_maximal = {
        subset for items in frequent for subset in brute.immediate_subsets(items)
    }
    candidates = {
        tuple(sorted({*items, trait}))
        for items in [(), *border_frequent]
        for trait in traits
    }
    expected = {
        "closed_itemsets": brute.closed_itemsets(frequent),
        "maximal_itemsets": frequent.keys() - non_maximal,
        "minimal_generators": [
            items
            for items, n in frequent.items()
            if all(
                frequent.get(subset, len(baskets)) > n
                for subset in brute.immediate_subsets(items)
            )
        ],
        "negative_border": [
            items
            for items in candidates - border_frequent.keys()
            if {(), *border_frequent} >= {*brute.immediate_subsets(items)}
        ],
    }
    for name, itemsets in expected.items():
        expected_rows = (
            (format_items(items), len(items), brute.support(baskets, items))
            for items in itemsets
        )
        check(name, "itemset n_items support", expected_rows, str(tmp_path))


def test_association_and_productive_rules(check, receipts):
    supports = mined(receipts, 0.002, 3)
    counts = {**supports, (): len(receipts)}
    all_rules = []
    productive_rules = []
    for antecedent, consequent, support, confidence in rules(supports):
        lift = confidence * counts[()] / counts[consequent,]
        all_rules.append(
            (format_items(antecedent), consequent, support, confidence, lift)
        )
        subsets = [(), *brute.subsets(antecedent, len(antecedent) - 1)]
        baseline = max(
            Fraction(counts[tuple(sorted([*subset, consequent]))], counts[subset])
            for subset in subsets
        )
        if Fraction(support, counts[antecedent]) - baseline >= Fraction(1, 20):
            productive_rules.append((*all_rules[-1], confidence - baseline))
    columns = "antecedent consequent support confidence lift"
    check("association_rules", columns, all_rules)
    check("productive_rules", f"{columns} improvement", productive_rules)


def test_rule_holdout_check(check, receipts):
    dated = [receipt for receipt in receipts if receipt["sold_at"]]
    count_test_support = supports_in(
        receipt for receipt in dated if receipt["sold_at"] >= TRAIN_TEST_CUTOFF
    )
    train_supports = mined(
        [receipt for receipt in dated if receipt["sold_at"] < TRAIN_TEST_CUTOFF],
        0.002,
        3,
    )
    expected = []
    for antecedent, consequent, _, confidence in rules(train_supports):
        matches = count_test_support(antecedent)
        hits = count_test_support([*antecedent, consequent])
        test_confidence = hits / matches if matches else None
        expected.append(
            (
                format_items(antecedent),
                consequent,
                confidence,
                matches,
                hits,
                test_confidence,
            )
        )
    columns = "antecedent consequent confidence test_matches test_hits test_confidence"
    check("rule_holdout_check", columns, expected)


def test_basket_pattern_matches(check, receipts):
    expected = (
        (receipt["line_id"], format_items(items), support)
        for items, support in mined(receipts, 0.005, 3).items()
        for receipt in receipts
        if len(items) > 1 and all(item in receipt["items"] for item in items)
    )
    check("basket_pattern_matches", "line_id itemset support", expected)


def test_pair_affinity(check, receipts):
    n = len(receipts)
    count_support = supports_in(receipts)
    expected = []
    for (item_a,), (item_b,) in combinations(sorted(mined(receipts, 0.01, 1)), 2):
        a = count_support([item_a])
        b = count_support([item_b])
        both = count_support([item_a, item_b])
        phi = (n * both - a * b) / math.sqrt(a * b * (n - a) * (n - b))
        expected.append(
            (item_a, item_b, both, n * both / (a * b), both / (a + b - both), phi)
        )
    check("pair_affinity", "item_a item_b support lift jaccard phi", expected)


def test_related_tags(check, tag_supports):
    related = defaultdict(list)
    for items, support in tag_supports.items():
        for item, other in permutations(items if support >= 2 else (), 2):
            related[item].append((-support, other))
    expected = (
        (item, other, -neg_support, rank, -neg_support / tag_supports[item,])
        for item, others in related.items()
        for rank, (neg_support, other) in enumerate(sorted(others)[:10], start=1)
    )
    check("related_tags", "item other support rank confidence", expected)


def test_similar_tags(check, tag_supports):
    expected = []
    for items, support in tag_supports.items():
        item_supports = [tag_supports[item,] for item in items]
        if (
            len(items) == 2
            and min(item_supports) >= 3
            and 2 * support >= sum(item_supports) - support
        ):
            expected.append((*items, support / (sum(item_supports) - support)))
    check("approx_similar_tags", "item_a item_b similarity_estimate", expected)


def test_emerging_itemsets(check, receipts):
    weeks, expected = defaultdict(list), []
    for receipt in receipts:
        if sold_at := receipt["sold_at"]:
            weeks[sold_at.date() - timedelta(sold_at.weekday())].append(receipt)
    for week_start, week in weeks.items():
        if previous_week := weeks.get(week_start - timedelta(7)):
            count_previous_support = supports_in(previous_week)
            for items, support in mined(week, 0.005, 3, least=3).items():
                if support * len(previous_week) >= 2 * count_previous_support(
                    items
                ) * len(week):
                    expected.append(
                        (
                            week_start,
                            format_items(items),
                            support,
                            count_previous_support(items),
                        )
                    )
    check("emerging_itemsets", "week_start itemset support previous_support", expected)


def test_class_contrast_patterns(check, records):
    classes = [
        [row for row in records if row["label"] is label] for label in (True, False)
    ]
    support_counters = list(map(supports_in, classes))
    expected = []
    for items in mined(classes[0] + classes[1], 0.05, 3):
        counts = [count_support(items) for count_support in support_counters]
        shares = [
            Fraction(count, len(class_rows))
            for count, class_rows in zip(counts, classes)
        ]
        if abs(shares[0] - shares[1]) >= Fraction(1, 10):
            expected.append((format_items(items), *counts, *map(float, shares)))
    columns = "itemset support_true support_false share_true share_false"
    check("class_contrast_patterns", columns, expected)


def test_conditional_prefix_counts(check, records):
    supports = mined(records, 0.1, 2)
    counts = Counter()
    ranked_items = sorted(
        (-support, *items) for items, support in supports.items() if len(items) == 1
    )
    for rank, (_, item) in enumerate(ranked_items):
        higher_ranked = (other for _, other in ranked_items[:rank])
        sort_keys = (
            (-supports.get(tuple(sorted([item, other])), 0), other)
            for other in higher_ranked
        )
        conditional_items = [
            other for neg_support, other in sorted(sort_keys) if neg_support
        ]
        for record in records:
            path = [
                other
                for other in conditional_items
                if {item, other} <= set(record["items"])
            ]
            counts.update(
                (item, format_items(path[:depth]), depth)
                for depth in range(1, len(path) + 1)
            )
    expected = ((*key, count) for key, count in counts.items())
    check("conditional_prefix_counts", "item path depth support", expected)


def test_attribute_value_itemsets(check, sample_tables):
    orders, customers = (
        read_table_rows(sample_tables, name) for name in ("orders", "customer")
    )
    segments = {
        customer["c_custkey"]: customer["c_mktsegment"] for customer in customers
    }
    prices = sorted(order["o_totalprice"] for order in orders)
    for order in orders:
        attributes = {
            "status": order["o_orderstatus"],
            "priority": order["o_orderpriority"].replace(" ", "_"),
            "segment": segments[order["o_custkey"]],
            "price": 1 + 4 * bisect_left(prices, order["o_totalprice"]) // len(prices),
        }
        order["items"] = [f"{name}={value}" for name, value in attributes.items()]
    expected = (
        (format_items(items), len(items), n)
        for items, n in mined(orders, 0.015, 4).items()
    )
    check("attribute_value_itemsets", "itemset n_items support", expected)


def test_stream_item_counts(check, receipts):
    sales_by_key = defaultdict(list)
    for receipt in receipts:
        for item, count in Counter(receipt["items"]).items():
            sales_by_key[receipt["store_id"], item].append((count, receipt["sold_at"]))
    expected = (
        (
            *key,
            len(sales),
            sum(n for n, _ in sales),
            max((ts for _, ts in sales if ts), default=None),
        )
        for key, sales in sales_by_key.items()
    )
    check(
        "stream_item_counts", "store_id item support occurrences last_sold_at", expected
    )


def test_stream_watch_set_hits(check, receipts, sample_tables):
    hits = Counter(
        (watch["watch_id"], receipt["sold_at"].date())
        for watch in read_rows_with_items(sample_tables, "watch_sets")
        for receipt in receipts
        if watch["items"]
        and receipt["sold_at"]
        and set(watch["items"]) <= set(receipt["items"])
        if watch["store_id"] in (None, receipt["store_id"])
    )
    expected = ((*key, count) for key, count in hits.items())
    check("stream_watch_set_hits", "watch_id sold_on n_hits", expected)


def test_audit_pattern_files(check, saved):
    expected = []
    for run_id, run_supports in saved.items():
        lower_bounds = Counter()
        for items, support in run_supports.items():
            for subset in filter(None, brute.immediate_subsets(items)):
                lower_bounds[subset] = max(lower_bounds[subset], support)
        for subset, support in lower_bounds.items():
            if run_supports.get(subset, -1) < support:
                problem = "too_low" if subset in run_supports else "missing"
                expected.append(
                    (
                        run_id,
                        format_items(subset),
                        problem,
                        run_supports.get(subset),
                        support,
                    )
                )
    check(
        "audit_pattern_files", "run_id itemset problem support least_support", expected
    )


def test_diff_consecutive_runs(check, saved, runs_by_dataset):
    expected = []
    for runs in runs_by_dataset.values():
        for previous_run_id, run_id in pairwise(run["run_id"] for run in runs):
            for items in {*saved[previous_run_id], *saved[run_id]}:
                old = saved[previous_run_id].get(items)
                new = saved[run_id].get(items)
                status = "new" if old is None else "gone" if new is None else "kept"
                expected.append(
                    (run_id, format_items(items), previous_run_id, new, old, status)
                )
    columns = "run_id itemset previous_run_id support previous_support status"
    check("diff_consecutive_runs", columns, expected)


def test_bound_supports_across_runs(check, saved, runs_by_dataset):
    def get_upper_bound(run, items):
        max_infrequent_support = math.ceil(run["min_support"] * run["data_size"]) - 1
        default_bound = (
            run["data_size"] if len(items) > run["max_len"] else max_infrequent_support
        )
        return saved[run["run_id"]].get(items, default_bound)

    expected = []
    for dataset, runs in runs_by_dataset.items():
        results = [saved[run["run_id"]] for run in runs]
        for items in set().union(*results):
            supports = [result[items] for result in results if items in result]
            upper_bound = sum(get_upper_bound(run, items) for run in runs)
            expected.append(
                (
                    dataset,
                    format_items(items),
                    len(supports),
                    sum(supports),
                    upper_bound,
                )
            )
    check(
        "bound_supports_across_runs",
        "dataset itemset n_runs support_low support_high",
        expected,
    )


def test_load_pattern_lines_writes_patterns_and_quarantines_malformed(
    spark, sample_tables, tmp_path
):
    lines = read_table_rows(sample_tables, "pattern_lines")
    target = f"{tmp_path}/loaded"
    saved_files.load_pattern_lines(
        read_table(spark, sample_tables, "pattern_lines"), target, 2
    )
    parsed = [
        (row["pattern_line_id"], row["line"], parse_pattern(row["line"]))
        for row in lines
    ]
    expected = [
        (n, format_items(pattern[0]), pattern[1])
        for n, _, pattern in parsed
        if pattern and len(pattern[0]) <= 2
    ]
    malformed = [(n, line) for n, line, pattern in parsed if not pattern]
    patterns_df, quarantine_df = map(
        spark.read.parquet, [f"{target}/patterns", f"{target}/quarantine"]
    )
    assert rows(patterns_df, "pattern_line_id", "items", "support") == sorted(expected)
    assert malformed and rows(quarantine_df, "pattern_line_id", "line") == sorted(
        malformed
    )


def test_rank_count_lines_writes_ranks_and_quarantines_malformed(
    spark, odd_tables, tmp_path
):
    counts = defaultdict(Counter)
    malformed = []
    target = f"{tmp_path}/lists"
    for row in read_table_rows(odd_tables, "count_lines"):
        item, count, *_ = *brute.tokens(row["line"]), "", ""
        if re.fullmatch("[0-9]{1,18}", count):
            counts[row["run_id"]][item] = max(counts[row["run_id"]][item], int(count))
        else:
            malformed.append((row["count_line_id"], row["line"]))
    expected = [
        (run_id, item, run_counts[item], rank)
        for run_id, run_counts in counts.items()
        for rank, item in enumerate(
            sorted(sorted(run_counts), key=run_counts.get, reverse=True), start=1
        )
    ]
    saved_files.rank_count_lines(read_table(spark, odd_tables, "count_lines"), target)
    ranked_df, quarantine_df = (
        spark.read.parquet(f"{target}/{name}") for name in ("ranked", "quarantine")
    )
    assert rows(ranked_df, "run_id", "item", "support", "rank") == sort_rows(expected)
    assert malformed and rows(quarantine_df, "count_line_id", "line") == sorted(
        malformed
    )
