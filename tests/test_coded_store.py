"""Tests that dictionary codes stay stable across batches, retries and failures."""

from __future__ import annotations

from datetime import date

import pytest

from basketweave.jobs.coded_store import EncodedBasketStore
from basketweave.sources.tables import create_small_dataframe

SCHEMA = "basket_id long, items array<string>, loaded_on date"
FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (3, 4, 5))
EARLY_ROWS = [(1, ["b", "a", "a"], FIRST), (2, ["b"], FIRST), (3, None, FIRST)]
LATE_ROWS = [(4, ["z", "a"], SECOND), (5, ["c", "z"], THIRD), (6, ["c"], THIRD)]


def test_retry_of_partially_committed_batch_is_idempotent(spark, tmp_path, monkeypatch):
    def fail_append(*args):
        raise OSError("disk full")

    store = EncodedBasketStore(spark, str(tmp_path))
    store.load(create_small_dataframe(spark, EARLY_ROWS, SCHEMA), 1)
    second_batch_df = create_small_dataframe(spark, LATE_ROWS, SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store.baskets, "append", fail_append)
        store.load(second_batch_df, 2)
    store.load(second_batch_df, 2)
    store.load(second_batch_df, 2)
    with pytest.raises(ValueError, match="later than all stored"):
        store.load(second_batch_df, 3)

    entries = sorted(store.dictionary.read().select("code", "item").collect())
    assert entries == [(1, "b"), (2, "a"), (3, "z"), (4, "c")]
    assert sorted(
        store.baskets.read().select("basket_id", "codes", "n_new").collect()
    ) == [
        (1, [1, 2], 2),
        (2, [1], 1),
        (3, [], 0),
        (4, [2, 3], 1),
        (5, [3, 4], 1),
        (6, [4], 1),
    ]


def test_rejects_basket_with_null_load_date(spark, tmp_path):
    with pytest.raises(ValueError, match="loaded_on"):
        EncodedBasketStore(spark, str(tmp_path)).load(
            create_small_dataframe(spark, [(1, ["a"], None)], SCHEMA), 1
        )
