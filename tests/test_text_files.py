"""Tests for text formats: lossless round trips, ordering across files and input validation."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from basketweave.functions import formats
from basketweave.operators.patterns import build_item_index
from basketweave.sources import text
from basketweave.sources.tables import create_small_dataframe
from tests.support import brute
from tests.support.results import (
    make_baskets_df,
    read_part_lines,
    rows,
    collect_supports,
)
from tests.support.tables import (
    EDGE_CASE_ITEMS,
    MALFORMED_COUNT_LINES,
    MALFORMED_PATTERN_LINES,
)

ITEMSETS = {
    items: 10**17 + len(items[0]) for items in brute.subsets(EDGE_CASE_ITEMS, 2)
}


def make_itemsets_df(spark):
    itemset_rows = [(list(items), support) for items, support in ITEMSETS.items()]
    return create_small_dataframe(
        spark, itemset_rows, "items array<string>, support long"
    )


def test_reads_baskets_from_all_files_with_mixed_line_endings(spark, tmp_path):
    (tmp_path / "monday").write_bytes(b"a b\r\n\nb  a \n")
    (tmp_path / "tuesday").write_bytes(b"a b")
    baskets_df = text.read_baskets(spark, str(tmp_path), num_partitions=3)
    assert rows(baskets_df, "items") == [("",), ("a b",), ("a b",), ("b a",)]
    assert baskets_df.select("basket_id").distinct().count() == 4


def test_baskets_round_trip(spark, tmp_path):
    baskets = [
        ["\N{ZERO WIDTH NO-BREAK SPACE}first"],
        EDGE_CASE_ITEMS,
        [],
        ["a", "a"],
        ["a", "a"],
    ]
    text.write_baskets(make_baskets_df(spark, baskets), str(tmp_path / "out"))
    loaded_df = text.read_baskets(spark, str(tmp_path / "out"))
    assert sorted(row["items"] for row in loaded_df.collect()) == sorted(baskets)


def test_itemsets_round_trip_in_lexicographic_order(any_spark, tmp_path):
    output_dir = str(tmp_path / "out")
    text.write_itemsets(make_itemsets_df(any_spark), output_dir)
    sorted_entries = sorted(
        (f"[{', '.join(items)}]", support) for items, support in ITEMSETS.items()
    )
    expected_lines = [f"{key} : \t{support}" for key, support in sorted_entries]
    assert read_part_lines(output_dir) == expected_lines
    assert rows(text.read_numbered_lines(any_spark, output_dir)) == list(
        enumerate(expected_lines, start=1)
    )
    assert collect_supports(text.read_itemsets(any_spark, output_dir)) == ITEMSETS


def test_item_counts_round_trip_in_both_formats(spark, tmp_path):
    counts = sorted((item, len(item)) for item in EDGE_CASE_ITEMS)
    counts_df = create_small_dataframe(spark, counts, "item string, support long")
    for write in (text.write_item_counts, text.write_ranked_items):
        write(counts_df, str(tmp_path / write.__name__))
        assert (
            rows(text.read_item_counts(spark, str(tmp_path / write.__name__))) == counts
        )


def test_index_round_trip(spark, tmp_path):
    index_df = build_item_index(make_itemsets_df(spark))
    text.write_item_index(index_df, str(tmp_path / "out"))
    loaded_df = text.read_item_index(spark, str(tmp_path / "out"))
    assert sorted(loaded_df.collect()) == sorted(index_df.collect())


@pytest.mark.parametrize(
    ("parse", "lines"),
    [
        (formats.parse_pattern, MALFORMED_PATTERN_LINES),
        (formats.parse_count, MALFORMED_COUNT_LINES),
    ],
)
def test_malformed_lines_parse_to_nulls(spark, parse, lines):
    parsed_df = (
        create_small_dataframe(spark, zip(lines), "line string")
        .withColumns(parse("line"))
        .drop("line")
    )
    assert rows(parsed_df) == [(None, None)] * len(lines)


def test_read_itemsets_raises_on_malformed_line(spark, tmp_path):
    # The second line is synthetic test data, deliberately truncated.
    (tmp_path / "patterns").write_text("[a] : \t1\n[a, b\n")
    with pytest.raises(PySparkException, match="malformed line"):
        text.read_itemsets(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("item", [None, "", "two words", "line\nbreak"])
def test_rejects_items_that_cannot_round_trip(spark, item):
    with pytest.raises(PySparkException, match="white space"):
        make_baskets_df(spark, [["a", item]]).select(
            formats.format_itemset("items")
        ).collect()
