"""Tests for shard balance and data movement in the weighted hash tree."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from basketweave.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
)
from tests.llm import corpus
from tests.support.results import rows

N_KEYS = 40_000


def placements(spark, *layouts):
    columns = (
        shard_for_key(col("id"), layout).alias(f"_{n}")
        for n, layout in enumerate(layouts)
    )
    return [
        column.to_pylist()
        for column in spark.range(N_KEYS).select(*columns).toArrow().columns
    ]


def assert_proportional(shards, layout):
    weights = {shard.number: shard.weight for shard in layout if not shard.vacant}
    counts = Counter(shards)
    assert counts.keys() == weights.keys()
    for shard_id, weight in weights.items():
        expected = N_KEYS * weight / sum(weights.values())
        assert abs(counts[shard_id] - expected) <= 4.5 * expected**0.5


@pytest.mark.parametrize("n_shards", [1, 4, 7, 13, 24, 25])
def test_adding_shard_keeps_balance_and_moves_rows_only_to_new_shard(spark, n_shards):
    layouts = build_uniform_layout(n_shards), build_uniform_layout(n_shards + 1)
    before, after = placements(spark, *layouts)
    assert all(new in (old, n_shards) for old, new in zip(before, after))
    assert_proportional(before, layouts[0])
    assert_proportional(after, layouts[1])


def test_increasing_shard_weight_moves_rows_only_into_its_ancestor_subtrees(spark):
    layout = build_uniform_layout(24)
    reweighted = [
        replace(shard, weight=3.0) if shard.number == 9 else shard for shard in layout
    ]
    before, after, reordered = placements(spark, layout, reweighted, reweighted[::-1])
    assert_proportional(after, reweighted)
    assert reordered == after
    for old, new in {pair for pair in zip(before, after) if pair[0] != pair[1]}:
        subtree_size = next(size for size in (8, 4, 1) if old // size != new // size)
        assert new // subtree_size == 9 // subtree_size


def test_draining_shard_in_unbalanced_tree_moves_only_its_rows(spark):
    layout = [
        Shard("east", "a", 0, 2),
        Shard("east", "a", 1),
        Shard("east", "b", 2, 0.5),
    ]
    layout += [Shard("west", "a", 7, 4)]
    drained = [replace(layout[0], vacant=True), *layout[1:]]
    before, after = placements(spark, layout, drained)
    assert all(old in (0, new) for old, new in zip(before, after))
    assert_proportional(before, layout)
    assert_proportional(after, drained)


def test_slots_are_contiguous_with_skewed_and_null_keys_and_extra_columns(any_spark):
    records = [*enumerate(corpus.EDGE_CASE_TEXTS * 30), *[(5, "x"), (None, None)] * 150]
    records.append((1, "x" * 10**6))
    df = corpus.with_extra_columns(
        corpus.documents(any_spark, records), "shard", "slot"
    )
    actual = assign_shards(df, build_uniform_layout(5)).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(records)
    assert len({(row.doc_id, row.shard) for row in actual}) == len(dict(records))
    sizes = Counter(row.shard for row in actual)
    expected = [(shard, slot) for shard in range(5) for slot in range(sizes[shard])]
    assert sorted((row.shard, row.slot) for row in actual) == expected
    assert corpus.has_extra_columns(actual)


def test_assignment_is_independent_of_partitioning_and_uses_no_python_udfs(spark):
    df = spark.range(500).toDF("doc_id")
    layout = build_uniform_layout(24)
    sharded_df = assign_shards(df, layout)
    assert rows(sharded_df) == rows(assign_shards(df.repartition(7), layout))
    assert "Python" not in corpus.get_physical_plan(sharded_df)
    assert assign_shards(df.limit(0), layout).collect() == []


@pytest.mark.parametrize(
    "layout",
    [
        [],
        [Shard("r", "k", 0, vacant=True)],
        [Shard("r", "k", 0, 0)],
        [Shard("r", "k", 0)] * 2,
    ],
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(lit(1), layout)
