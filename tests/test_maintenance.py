"""Tests for stored tables, transaction corrections and incremental itemset maintenance."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from basketweave import Threshold
from basketweave.jobs.corrections import TransactionStore
from basketweave.jobs.daily_counts import DailyItemCounts
from basketweave.operators import incremental
from basketweave.plans.limits import TASK_BYTES
from basketweave.sources.files import Location
from basketweave.sources.stored import StoredTable
from basketweave.sources.tables import create_small_dataframe
from tests.support import brute
from tests.support.results import make_baskets_df, rows, collect_supports

BASKETS = brute.random_baskets(5, 200, "abcdefgh", 6)
THRESHOLD = Threshold(0.1)


def sum_by_key(table):
    return table.groupBy("key").agg(F.sum("total").alias("total"))


def make_unit_totals_df(spark, n_keys):
    return spark.range(n_keys).selectExpr("xxhash64(id) AS key", "1L AS total")


def make_signed_changes_df(spark, added, removed):
    changes = [*((items, 1) for items in added), *((items, -1) for items in removed)]
    return create_small_dataframe(spark, changes, "items array<string>, sign int")


def test_merge_is_idempotent_per_batch_id(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), sum_by_key)
    assert not table.exists()
    for batch_id in ("first-load", "load", "first-load", "a/*", "load"):
        table.merge(batch_id, make_unit_totals_df(spark, 1), last=batch_id)
    assert rows(table.read(), "total") == [(3,)]
    assert (table.version(), table.notes()) == (3, {"last": "a/*"})


def test_failure_before_commit_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, str(tmp_path), sum_by_key)
    table.merge(1, make_unit_totals_df(spark, 1))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Location, "move_to")
        table.merge(2, make_unit_totals_df(spark, 1))
    assert rows(table.read(), "total") == [(1,)]
    table.merge(2, make_unit_totals_df(spark, 1))
    assert rows(table.read(), "total") == [(2,)]
    assert len(table.unused_folders()) == 2


def test_small_batches_do_not_rewrite_large_table(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(TASK_BYTES.key, "2000")
    table = StoredTable(session, str(tmp_path), sum_by_key)
    table.merge(0, make_unit_totals_df(session, 5000))
    (base_dir,) = (tmp_path / "data").iterdir()
    for batch_id in (1, 2):
        table.merge(batch_id, make_unit_totals_df(session, 2))
    assert str(base_dir) not in table.unused_folders()
    assert rows(table.read().groupBy("total").count()) == [(1, 4998), (3, 2)]


def test_partitions_are_read_merged_and_replaced_independently(spark, tmp_path):
    def make_batch_df(*keys):
        return create_small_dataframe(
            spark, ((key, 1) for key in keys), "key long, total long"
        )

    table = StoredTable(spark, str(tmp_path), sum_by_key, part="key div 10")
    table.merge(0, make_batch_df(None, 1, 11, -21))
    table.merge(1, make_batch_df(11, 12))
    assert [folder.rpartition("/")[2] for folder in table.unused_folders()] == [
        "part=1"
    ]
    assert rows(table.read([1, 7])) == [(11, 2), (12, 1)]
    table.replace(2, make_batch_df(2), parts=[0, 1])
    assert (rows(table.read()), rows(table.read([1]))) == ([(-21, 1), (2, 1)], [])


def test_late_arriving_receipts_update_counts_for_their_sale_date(spark, tmp_path):
    def load_batch(batch_id, *receipts):
        records = [
            (line, sold_at, datetime(2025, 3, batch_id)) for line, sold_at in receipts
        ]
        schema = "line string, sold_at timestamp_ntz, loaded_at timestamp_ntz"
        table.load(create_small_dataframe(spark, records, schema), batch_id)

    table = DailyItemCounts(spark, str(tmp_path))
    monday = datetime(2025, 3, 3, 23, 59)
    load_batch(4, ("a a b", monday), ("lost", None))
    load_batch(9, ("a", monday))
    load_batch(4, ("a a b", monday), ("lost", None))
    assert rows(table.counts.read()) == [
        (monday.date(), "a", 2, datetime(2025, 3, 9)),
        (monday.date(), "b", 1, datetime(2025, 3, 4)),
    ]
    assert rows(table.quarantine.read(), "line", "reason") == [
        ("lost", "sold_at is null")
    ]


@pytest.mark.parametrize("order", ["early late", "late early late"])
def test_corrections_are_order_independent_and_idempotent(spark, tmp_path, order):
    day_1 = datetime(2025, 5, 1)
    day_2 = datetime(2025, 5, 2)
    feeds = {
        "early": [
            (1, 1, "put", "x", day_1),
            (2, 2, "delete", None, day_1),
            (3, 3, "PUT", "x", day_1),
        ],
        "late": [
            (4, 1, "delete", None, day_1),
            (5, 2, "put", "back", day_2),
            (6, 9, "put", None, day_2),
        ],
    }
    schema = (
        "change_id long, line_id long, op string, line string, changed_at timestamp_ntz"
    )
    store = TransactionStore(spark, str(tmp_path))
    store.create(
        create_small_dataframe(
            spark, [(1, "a"), (2, "b"), (3, "c")], "line_id long, line string"
        )
    )
    for batch_id, feed_name in enumerate(order.split()):
        store.apply(create_small_dataframe(spark, feeds[feed_name], schema), batch_id)
    assert rows(store.lines()) == [
        (2, "back", "replaced"),
        (3, "c", "kept"),
        (9, None, "added"),
    ]
    assert rows(store.quarantine.read(), "change_id") == [(3,)]


def test_small_change_feed_does_not_rewrite_existing_files(spark, tmp_path):
    def get_file_sizes():
        return {path: path.stat().st_size for path in tmp_path.rglob("*.parquet")}

    store = TransactionStore(spark, str(tmp_path))
    store.create(
        spark.range(50_000).selectExpr("id AS line_id", "md5(string(id)) AS line")
    )
    sizes_before = get_file_sizes()
    schema = (
        "change_id long, line_id long, op string, line string, changed_at timestamp_ntz"
    )
    for batch_id in (1, 2):
        change = (batch_id, batch_id, "put", "new", datetime(2025, 5, 1))
        store.apply(create_small_dataframe(spark, [change], schema), batch_id)
    assert sizes_before.items() <= get_file_sizes().items()
    assert sum(get_file_sizes().values()) < 1.01 * sum(sizes_before.values())
    assert rows(store.lines().groupBy("origin").count()) == [
        ("kept", 49_998),
        ("replaced", 2),
    ]


def test_small_incremental_update_does_not_rescan_baskets(spark):
    added = [list("abcd"), list("abx"), []]
    removed = BASKETS[:25]
    after = [*BASKETS[25:], *added]
    tracked = incremental.track(make_baskets_df(spark, BASKETS), THRESHOLD, 3)
    updated = incremental.update(
        tracked, make_signed_changes_df(spark, added, removed), None, THRESHOLD, 3
    )
    assert collect_supports(updated.frequent(THRESHOLD)) == brute.frequent(
        after, 0.1 * len(after), 3
    )


def test_newly_frequent_itemset_support_includes_historical_baskets(spark):
    before = [*BASKETS, list("xyz")]
    added = [list("xyz")] * 60
    after = [*before, *added]
    changes_df = make_signed_changes_df(spark, added, [])
    tracked = incremental.track(make_baskets_df(spark, before), THRESHOLD, 3)
    updated = incremental.update(
        tracked, changes_df, make_baskets_df(spark, after), THRESHOLD, 3
    )

    old_itemsets, new_itemsets = (
        brute.frequent(baskets, 0.1 * len(baskets), 3) for baskets in (before, after)
    )
    status = {(True, True): "stayed", (True, False): "left", (False, True): "entered"}
    assert rows(
        incremental.compare_itemsets(tracked, updated, changes_df, THRESHOLD)
    ) == sorted(
        (
            " ".join(items),
            brute.support(before, items),
            brute.support(after, items),
            status[items in old_itemsets, items in new_itemsets],
        )
        for items in {*old_itemsets, *new_itemsets}
    )
