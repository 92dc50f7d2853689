"""Tests for the Jaccard similarity join, using all-pairs comparison as the reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from basketweave.llm import candidates, jaccard_join, prefixes
from basketweave.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from basketweave.llm.prefixes import (
    SimilarityConfig,
    choose_required_matches,
    profile_texts,
)
from tests.llm import corpus
from tests.support.results import sort_rows, rows


def apply_random_edits(rng, text, n_edits):
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"w{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def jaccard(left, right):
    return len(left & right) / max(len(left | right), 1)


def generate_near_duplicates(seed):
    """Generate small and large near-duplicate clusters, edit chains and texts sharing a passage."""
    rng = random.Random(seed)
    passage, cluster_text, chain_text = (
        corpus.generate_prose(rng, n_words) for n_words in (60, 80, 120)
    )
    texts = [
        apply_random_edits(rng, cluster_text, rng.randint(1, 4)) for _ in range(200)
    ]
    texts += [
        f"{passage} {corpus.generate_prose(rng, rng.randint(1, 15))}" for _ in range(80)
    ]
    texts += [chain_text := apply_random_edits(rng, chain_text, 2) for _ in range(25)]
    for _ in range(25):
        original = corpus.generate_prose(rng, rng.randint(8, 150))
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 5))
            for _ in range(rng.randint(1, 5))
        ]
    texts += [*corpus.EDGE_CASE_TEXTS * 2, "ONE two", "two one"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("session", "width", "threshold"),
    [("spark", 3, "0.9"), ("spark", 1, "0.5"), ("cramped_spark", 5, "0.8")],
)
def test_connected_components_match_brute_force(request, session, width, threshold):
    texts = generate_near_duplicates(width)
    df = corpus.documents(request.getfixturevalue(session), texts)
    result_df = find_near_duplicates(df, SimilarityConfig(width, float(threshold)))
    assert rows(result_df) == corpus.expected_near_duplicate_rows(
        texts, width, threshold
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = [text or "" for text in generate_near_duplicates(4)]
    shingle_sets = {texts.index(text): corpus.shingles(text, 3) for text in texts}
    scored_pairs = (
        (a, b, jaccard(shingle_sets[a], shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    result = find_similar_pairs(
        corpus.with_extra_columns(corpus.documents(spark, texts)),
        SimilarityConfig(3, 0.8),
    )
    assert rows(result.pairs) == [pair for pair in scored_pairs if pair[2] >= 0.8]
    assert rows(result.members) == list(enumerate(map(texts.index, texts)))


def test_find_similar_pairs_handles_null_ids_duplicate_rows_and_empty_input(spark):
    result = find_similar_pairs(
        corpus.documents(spark, [(None, "a"), (5, "A"), (5, "A"), (6, None)])
    )
    assert rows(result.pairs) == [(5, None, 1.0)]
    assert rows(result.members) == sort_rows([(None, None), (5, 5), (5, 5), (6, 6)])
    assert list(map(rows, find_similar_pairs(corpus.documents(spark, [])))) == [[], []]


def test_identical_texts_are_deduplicated_before_block_counting(spark, monkeypatch):
    count_block = prefixes._count_block

    def checked_count_block(block, *args):
        assert len(block) == 1
        return count_block(block, *args)

    monkeypatch.setattr(prefixes, "_count_block", checked_count_block)
    duplicates_df = spark.range(0, 30_000, 1, 6).selectExpr(
        "'one and the same' AS text"
    )
    assert rows(profile_texts(duplicates_df, 0, SimilarityConfig(3, 0.9)), "size") == [
        (2,)
    ]


@pytest.mark.parametrize("most_matches", [1, 8])
def test_prefix_filter_has_no_false_negatives_with_small_tiles(
    spark, monkeypatch, most_matches
):
    monkeypatch.setattr(candidates, "_TILE_POSTINGS", 50)
    config = SimilarityConfig(3, 0.8, most_matches)
    profiles_df = profile_texts(
        corpus.documents(spark, generate_near_duplicates(7)), 0, config
    )
    texts_df = profiles_df.where("needed IS NOT NULL").withColumn(
        "component", expr("if(node % 2 = 0, -1, node)")
    )
    pairs_df = candidates.generate_prefix_pairs(
        texts_df, candidates.find_hot_posting_lists(texts_df, config), config
    )
    candidate_pairs = [frozenset(pair) for pair in rows(pairs_df, "node", "partner")]
    shingle_sets = {
        node: corpus.shingles(text, 3) for node, text in rows(texts_df, "node", "text")
    }
    expected_pairs = {
        frozenset([left, right])
        for left in shingle_sets
        for right in shingle_sets
        if left % 2
        and left != right
        and jaccard(shingle_sets[left], shingle_sets[right]) >= 0.8
    }
    assert len(candidate_pairs) == len(set(candidate_pairs))
    assert expected_pairs and expected_pairs <= set(candidate_pairs)
    assert all(any(node % 2 for node in pair) for pair in candidate_pairs)
    assert (len(set(rows(texts_df, "needed"))) > 1) == (most_matches > 1)


def test_prefix_is_extended_only_while_estimated_cost_decreases():
    assert (
        choose_required_matches(
            np.array([9, 9, 9, 9, 9, 9]), shortest=3, size=500, most=4
        )
        == 4
    )
    assert (
        choose_required_matches(
            np.array([9, 9, 9, 9, 9000, 9000]), shortest=3, size=500, most=4
        )
        == 2
    )
    assert (
        choose_required_matches(np.array([1, 9000, 9000]), shortest=1, size=500, most=4)
        == 1
    )


def test_large_near_duplicate_cluster_needs_linear_number_of_comparisons(
    spark, monkeypatch
):
    rng, comparison_counts = random.Random(2), []
    original = corpus.generate_prose(rng, 200)
    verify = jaccard_join.verified_links
    texts = [original, *(apply_random_edits(rng, original, 3) for _ in range(1500))]

    def count_and_verify(batched_pairs, *args):
        comparison_counts.append(batched_pairs.rows)
        return verify(batched_pairs, *args)

    monkeypatch.setattr(jaccard_join, "verified_links", count_and_verify)
    result_df = find_near_duplicates(
        corpus.documents(spark, texts), SimilarityConfig(3, 0.9)
    )
    assert set(rows(result_df, "component_id", "component_size")) == {(0, len(texts))}
    assert sum(comparison_counts) <= 2 * len(texts)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(200_000)]
    texts = [words[:10], words[:9], words[20:31], words[20:29]]
    texts += [words, words[:180_000], words[20_001:]]
    result_df = find_near_duplicates(
        corpus.documents(spark, map(" ".join, texts)), SimilarityConfig(1, 0.9)
    )
    assert [row[1] for row in rows(result_df, "doc_id", "component_id")] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    records = [
        (None, "a"),
        (5, "A"),
        (None, "b"),
        (2, "c"),
        (2, "c"),
        (2, "d"),
        (7, ""),
        (7, None),
    ]
    df = corpus.with_extra_columns(
        corpus.documents(spark, records), "n_shingles", "size", "node"
    )
    assert rows(find_near_duplicates(df)) == sort_rows(
        [(None, 1, 5, 2), (5, 1, 5, 2), (None, 1, None, 1), (2, 1, 2, 1)]
        + [(2, 1, 2, 2), (7, 0, 7, 1)] * 2
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns and corpus.has_extra_columns(
        deduped_df.collect()
    )
    assert rows(deduped_df, "doc_id", "text") == sort_rows(set(records[1:]))


def test_handles_empty_input_and_blank_texts(spark):
    assert drop_near_duplicates(corpus.documents(spark, [])).collect() == []
    blank_df = corpus.documents(spark, [" ", " "])
    assert rows(find_near_duplicates(blank_df)) == [(0, 0, 0, 1), (1, 0, 1, 1)]
