"""Tests for exact deduplication, using grouping by full text as the reference."""

from __future__ import annotations

import pytest

from basketweave.llm import exact_dedup
from basketweave.llm.exact_dedup import drop_copies, mark_copies
from tests.llm import corpus
from tests.support.results import sort_rows, rows

LONG_TEXT = "long " * 300_000
TEXTS = [
    *corpus.EDGE_CASE_TEXTS * 2,
    *["ab", "ba", "Ab", "ab ", "é", "é", "only once"],
    *[LONG_TEXT + "a", LONG_TEXT + "b", LONG_TEXT + "a"],
    *["hot"] * 300,
]


@pytest.mark.parametrize("prefix_characters", [0, 256])
def test_duplicate_groups_match_grouping_by_text(any_spark, prefix_characters):
    ids_by_text = {}
    for doc_id, text in enumerate(TEXTS):
        ids_by_text.setdefault(text or "", []).append(doc_id)
    df = corpus.documents(any_spark, TEXTS)
    expected_marked = [
        (i, ids[-1], len(ids), i == ids[-1])
        for ids in ids_by_text.values()
        for i in ids
    ]
    assert rows(mark_copies(df, prefix_characters)) == sorted(expected_marked)
    expected_deduped = [(ids[-1], TEXTS[ids[-1]]) for ids in ids_by_text.values()]
    assert rows(drop_copies(df, prefix_characters)) == sorted(expected_deduped)


def test_computes_digest_only_for_texts_sharing_length_and_prefix(spark):
    texts = ["a length of its own", "one prefix", "two prefix", "same: x", "same: y"]
    df = corpus.documents(spark, texts)
    hashed_df = exact_dedup._with_digests(df, 4).where("digest IS NOT NULL")
    assert rows(hashed_df, "row.text") == [("same: x",), ("same: y",)]


def test_handles_null_ids_and_duplicate_rows(any_spark):
    records = [
        (None, "a"),
        (1, "a"),
        (None, "b"),
        (None, "b"),
        (2, "c"),
        (2, "c"),
        (2, "d"),
    ]
    df = corpus.documents(any_spark, records)
    assert rows(mark_copies(df)) == sort_rows(
        [(None, 1, 2, False), (1, 1, 2, True), (2, 2, 1, True)]
        + [(None, None, 2, True), (2, 2, 2, True)] * 2
    )
    assert rows(drop_copies(df)) == [(None, "b"), (1, "a"), (2, "c"), (2, "d")]


def test_preserves_extra_columns_that_collide_with_internal_names(any_spark):
    df = corpus.with_extra_columns(
        corpus.documents(any_spark, ["a", "a", "bb"]), "kept"
    )
    marked_rows = sorted(mark_copies(df).collect())
    deduped_df = drop_copies(df)
    assert [row.kept for row in marked_rows] == [False, True, True]
    assert deduped_df.columns == df.columns
    assert corpus.has_extra_columns(marked_rows) and corpus.has_extra_columns(
        deduped_df.collect()
    )


@pytest.mark.parametrize("operator", [mark_copies, drop_copies])
def test_handles_empty_input_and_uses_no_python_udfs(spark, operator):
    assert operator(corpus.documents(spark, [])).collect() == []
    plan = corpus.get_physical_plan(operator(corpus.documents(spark, ["a", "a"])))
    assert "Python" not in plan and "Arrow" not in plan
