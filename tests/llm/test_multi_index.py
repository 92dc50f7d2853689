"""Tests for the inverted multi-index, using brute-force search as the reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from basketweave.llm import multi_index
from basketweave.llm.multi_index import MultiIndex, find_nearest_neighbours
from basketweave.llm.quantizer import ProductQuantizer
from basketweave.sources.tables import create_small_dataframe
from tests.llm import corpus
from tests.support.results import rows


def embeddings(spark, records):
    return create_small_dataframe(
        spark, records, "vec_id long, embedding array<double>"
    )


def generate_clustered_vectors(count, dim):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, dim))
    points = centroids[rng.integers(30, size=count)] + 0.3 * rng.normal(
        size=(count, dim)
    )
    return dict(enumerate(points.tolist()))


def test_cells_near_yields_each_cell_once_ordered_by_summed_distance():
    points = np.array(list(generate_clustered_vectors(300, 5).values()))
    quantizer = ProductQuantizer.fit(points, 9)
    row_distances, col_distances = quantizer.distances(points[:1])
    cells = list(quantizer.cells_near(points[0]))
    assert (
        sorted(cells) == list(range(81)) and cells[0] == quantizer.cells_of(points)[0]
    )
    assert np.all(np.diff((row_distances.T + col_distances).ravel()[cells]) >= 0)


def test_exhaustive_reranking_is_exact_with_heavily_duplicated_vector(
    any_spark, monkeypatch
):
    monkeypatch.setattr(multi_index, "_QUERIES_PER_TASK", 8)
    vectors = generate_clustered_vectors(400, 7)
    vectors |= {vec_id: vectors[0] for vec_id in range(400, 600)}
    df = embeddings(any_spark, vectors.items())
    index = MultiIndex.build(df, sample_rows=100)
    assert index.cell_sizes.sum() == 600
    assert rows(index.search(df.where("vec_id % 20 = 0"), 5, n_entries=600)) == [
        (query_id, rank, vec_id, distance)
        for query_id in range(0, 600, 20)
        for rank, (distance, vec_id) in enumerate(
            corpus.find_nearest_neighbors(vectors, query_id, 5), start=1
        )
    ]


def test_calibrated_search_depth_meets_recall_on_small_fraction_of_index(spark):
    vectors = generate_clustered_vectors(3000, 16)
    df = embeddings(spark, vectors.items())
    index = MultiIndex.build(df)
    n_entries = index.entries_for_recall(10, 0.95)
    actual = rows(
        index.search(df.where("vec_id % 50 = 0"), 10, n_entries), "query_id", "vec_id"
    )
    expected = {
        (q, vec_id)
        for q in range(0, 3000, 50)
        for _, vec_id in corpus.find_nearest_neighbors(vectors, q, 10)
    }
    assert n_entries < 300
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_pruning_duplicate_vectors_preserves_search_results(spark):
    vectors = generate_clustered_vectors(800, 7)
    vectors |= {vec_id: vectors[0] for vec_id in range(800, 1200)}
    df = embeddings(spark, [*vectors.items(), *[(0, vectors[0])] * 9])
    full_index = MultiIndex.build(df)
    pruned_index = full_index.for_nearest(5)
    queries_df = df.where("vec_id % 10 = 0")
    assert (
        pruned_index.cell_sizes.sum()
        == pruned_index.entries.frame.count()
        == 800 + 9 + 5
    )
    assert rows(pruned_index.search(queries_df, 5, 2000)) == rows(
        full_index.search(queries_df, 5, 2000)
    )


def test_skewed_cell_is_split_across_shards(spark):
    index = MultiIndex.build(embeddings(spark, [(7, [1.0, 2.0])] * 900))
    shard_sizes = [
        count for _, count in rows(index._in_shards(300).groupBy("shard").count())
    ]
    assert len(shard_sizes) == 3 and max(shard_sizes) < 400


def test_ignores_invalid_vectors_and_keeps_duplicate_rows(spark):
    invalid_vectors = [None, [], [0.0], [None], [math.nan], [-math.inf], [1.0, 1.0]]
    records = [(1, [1.0]), (2, [3.0]), (2, [3.0]), (3, [-1.0]), (None, [1.0])]
    records += enumerate(invalid_vectors, 4)
    df = corpus.with_extra_columns(
        embeddings(spark, records), "vector", "cell", "query"
    )
    assert rows(
        find_nearest_neighbours(df, df.where("vec_id IS DISTINCT FROM 3"), k=10)
    ) == [
        *[(1, 1, 2, 2.0), (1, 2, 2, 2.0), (1, 3, 3, 2.0)],
        *[(2, 1, 1, 2.0)] * 2,
        *[(2, 2, 3, 4.0)] * 2,
    ]


def test_returns_no_rows_without_vectors_queries_or_neighbours(spark):
    single_row_df = embeddings(spark, [(1, [1.0, 0.0])])
    empty_df = embeddings(spark, [])
    for vectors_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        result_df = find_nearest_neighbours(vectors_df, queries_df, k=3)
        assert (result_df.columns, result_df.collect()) == (
            ["query_id", "rank", "vec_id", "distance"],
            [],
        )
