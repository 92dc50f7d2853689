"""Tests for word splitting, shingling and slicing of Arrow batches."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from basketweave.llm.batches import (
    WordSpans,
    deduplicate_segments,
    iter_slices,
    small_batches,
)
from tests.llm import corpus

TEXT_FRAGMENTS = ["a", "b", "\x00", "é", "x" * 7, "x" * 31, " ", "\n", " "]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_word_spans_respect_text_boundaries_and_hash_without_collisions(texts):
    words = WordSpans.of(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in text.encode().split()]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(text.encode().split()) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_distinct_shingle_counts_match_reference(texts, width):
    hashes, sizes = deduplicate_segments(
        *WordSpans.of(pa.array(texts, pa.string())).shingles(width)
    )
    expected = [corpus.shingles(text, width) for text in texts]
    assert sizes.tolist() == list(map(len, expected))
    assert len(set(hashes.tolist())) == len(frozenset().union(*expected))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 50))
def test_slices_cover_all_texts_and_exceed_target_size_by_at_most_one_text(
    texts, target_bytes
):
    chunks = [
        texts[row_slice]
        for row_slice in iter_slices(pa.array(texts, pa.string()), target_bytes)
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[1:]).encode()) < target_bytes for chunk in chunks)


def test_small_batches_limits_batch_size_only_inside_context(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def get_max_batch_bytes():
        texts_df = spark.range(0, 200, 1, 1).selectExpr(
            "repeat(string(id % 10), 100000)"
        )
        return max(
            size
            for (size,) in texts_df.mapInArrow(get_batch_sizes, "size long").collect()
        )

    with small_batches(spark):
        assert get_max_batch_bytes() < 5_000_000
    assert get_max_batch_bytes() > 20_000_000
