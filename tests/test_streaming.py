"""Tests for how streaming jobs handle late data, replayed batches and crashes."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from basketweave import Threshold
from basketweave.operators import incremental
from basketweave.queries import streams
from basketweave.sources.stored import StoredTable
from basketweave.sources.tables import create_small_dataframe
from basketweave.streaming.pairs import DecayedPairs, HeavyHitterPairs
from basketweave.streaming.receipts import RunningItemsets
from basketweave.streaming.scans import ScanBaskets
from basketweave.streaming.windows import Sessions, SlidingItemsets
from tests.support import brute
from tests.support.results import rows, collect_supports, read_table_rows

NOON = datetime(2025, 3, 10, 12)
POSTS_SCHEMA = "user long, time timestamp_ntz, line string"
SCANS_SCHEMA = "scan_id long, basket_id long, item string, scanned_at timestamp_ntz, received_at timestamp_ntz"


def run_batches_with_replay(job, schema, *batches):
    """Process the batches, then replay the last one as Spark does after a failure."""
    indexed_batches = list(enumerate(batches))
    for batch_id, batch in [*indexed_batches, indexed_batches[-1]]:
        job.process(create_small_dataframe(job.spark, batch, schema), batch_id)
    return job.result()


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


@pytest.fixture
def parts_touched(monkeypatch, tmp_path):
    """Provide a function that processes a job's second batch.

    The function returns the ``(table, partition)`` pairs that the batch read or wrote.
    """

    def process_batch(job, schema, batch):
        read_paths = []
        original_scan = StoredTable._scan
        existing_paths = set(tmp_path.glob("*/data/*/part=*"))

        def scan_spy(table, manifest, folders):
            read_paths.extend(
                tmp_path / table._data.path / folder["name"] for folder in folders
            )
            return original_scan(table, manifest, folders)

        with monkeypatch.context() as patch:
            patch.setattr(StoredTable, "_scan", scan_spy)
            job.process(create_small_dataframe(job.spark, batch, schema), 1)
        written_paths = set(tmp_path.glob("*/data/*/part=*")) - existing_paths
        paths = (
            path
            for path in (*read_paths, *written_paths)
            if path.name.startswith("part=")
        )
        return {
            (path.parts[-4], int(path.name.removeprefix("part="))) for path in paths
        }

    return process_batch


def test_small_batch_is_applied_incrementally_without_remining(
    spark, tmp_path, monkeypatch
):
    first = brute.random_baskets(5, 200, "abcdefgh", 6)
    second = [list("abx"), [], list("gh")]
    job = RunningItemsets(spark, str(tmp_path), Threshold(0.1), max_len=3)
    batches = [[(" ".join(items),) for items in batch] for batch in (first, second)]
    run_batches_with_replay(job, "value string", batches[0])
    monkeypatch.delattr(incremental, "track")
    assert collect_supports(
        run_batches_with_replay(job, "value string", *batches)
    ) == brute.frequent(first + second, 20.3, 3)


def test_very_late_post_touches_only_affected_day_partitions(
    spark, tmp_path, parts_touched
):
    def make_posts(*days):
        return [(1, datetime(1970, 1, 1) + timedelta(day), "a") for day in days]

    job = SlidingItemsets(spark, str(tmp_path), "time", 2, Threshold(0.5), max_len=2)
    run_batches_with_replay(job, POSTS_SCHEMA, make_posts(*range(20)))
    expected_partitions = {("baskets", day) for day in (2, 3, 4, 19, 20)}
    expected_partitions |= {("windows", day) for day in (2, 3, 19, 20)}
    assert parts_touched(job, POSTS_SCHEMA, make_posts(3, 20)) == expected_partitions
    assert [row[2] for row in rows(job.result())] == [1, 2, 2, 3, 3, *[2] * 16, 1]


def test_very_old_scan_touches_only_its_id_range_partition(
    spark, tmp_path, parts_touched
):
    def make_scans(*scan_ids):
        return [(scan_id, 7, "a", NOON, NOON) for scan_id in scan_ids]

    job = ScanBaskets(spark, str(tmp_path), timedelta(hours=1), ids_per_range=10)
    run_batches_with_replay(job, SCANS_SCHEMA, make_scans(*range(95)))
    touched_partitions = parts_touched(job, SCANS_SCHEMA, make_scans(12, 95))
    assert {
        partition for table, partition in touched_partitions if table == "seen"
    } == {1, 9}
    assert rows(job.result(), "n_scans") == [(96,)]


def test_batch_recomputes_sessions_only_for_affected_users(
    spark, tmp_path, parts_touched
):
    job = Sessions(spark, str(tmp_path), "user", "time", timedelta(minutes=30))
    job.process(
        create_small_dataframe(
            spark, [(user, NOON, "a") for user in range(60)], POSTS_SCHEMA
        ),
        0,
    )
    touched_partitions = parts_touched(
        job,
        POSTS_SCHEMA,
        [(1, minutes_after_noon(-5), "late"), (2, minutes_after_noon(900), "fresh")],
    )
    buckets = job.items.parts_of(spark.range(1, 3).toDF("owner"))
    assert touched_partitions == {
        (table, bucket) for table in ("sessions", "session_items") for bucket in buckets
    }
    assert rows(
        job.items.read().where("owner IN (1, 2)"), "owner", "started_at", "item"
    ) == [
        (1, minutes_after_noon(-5), "a"),
        (1, minutes_after_noon(-5), "late"),
        (2, NOON, "a"),
        (2, minutes_after_noon(900), "fresh"),
    ]


def test_sessions_handle_out_of_order_posts_and_crash_between_table_writes(
    spark, tmp_path
):
    rng = random.Random(1)
    posts = [
        (n % 2, minutes_after_noon(10 * rng.randrange(150)), rng.choice("abcdef"))
        for n in range(120)
    ]
    expected = []
    for user, event_time, item in sorted(posts):
        is_new_user = not expected or expected[-1][0] != user
        if is_new_user or event_time - expected[-1][2] > timedelta(minutes=30):
            expected.append([user, event_time, event_time, 0, set()])
        expected[-1][2:] = event_time, expected[-1][3] + 1, expected[-1][4] | {item}

    job_args = (spark, str(tmp_path), "user", "time", timedelta(minutes=30), 2)
    crashing_job = Sessions(*job_args)
    batches = [posts[:40], posts[40:80], posts[80:]]
    run_batches_with_replay(crashing_job, POSTS_SCHEMA, batches[0])
    crashing_job._sessions.merge = None
    with pytest.raises(TypeError):
        run_batches_with_replay(crashing_job, POSTS_SCHEMA, *batches)
    actual = rows(run_batches_with_replay(Sessions(*job_args), POSTS_SCHEMA, *batches))
    assert actual == [(*session, len(items)) for *session, items in expected]


def test_batch_is_applied_exactly_once_when_job_crashes_after_write(spark, tmp_path):
    class CrashingJob(RunningItemsets):
        def process(self, batch_df, batch_id):
            super().process(batch_df, batch_id)
            raise OSError("the machine is gone")

    input_dir = tmp_path / "inbox"
    job_args = (spark, str(tmp_path / "job"), Threshold(0.5), 2)
    input_dir.mkdir()
    stream_df = spark.readStream.text(str(input_dir))
    (input_dir / "first").write_text("a b\na\nc\n")
    with pytest.raises(StreamingQueryException):
        CrashingJob(*job_args).start(stream_df).awaitTermination()
    job = RunningItemsets(*job_args)
    assert collect_supports(job.result()) == {("a",): 2}

    (input_dir / "second").write_text("b c\n\nb c\n")
    job.start(stream_df).awaitTermination()
    assert collect_supports(job.result()) == {("b",): 3, ("c",): 3}


def test_deduplicates_scans_across_batches_and_quarantines_late_scans(spark, tmp_path):
    on_time = (1, 7, "b", NOON, minutes_after_noon(60))
    late = (2, 7, "x", NOON, minutes_after_noon(61))
    other_scans = [
        (3, 7, "a", minutes_after_noon(5), NOON),
        (4, 7, "b", minutes_after_noon(2), NOON),
        (5, 7, "y", None, NOON),
    ]
    job = ScanBaskets(spark, str(tmp_path), max_delay=timedelta(hours=1))
    baskets_df = run_batches_with_replay(
        job, SCANS_SCHEMA, [on_time, on_time, late], [], [late, on_time, *other_scans]
    )
    assert rows(baskets_df) == [(7, "a b", 3, NOON, minutes_after_noon(5))]
    assert rows(job.quarantine.read(), "scan_id", "reason") == [
        (2, "received late"),
        (5, "scanned_at is null"),
    ]


def test_late_post_merges_two_sessions(spark, tmp_path):
    job = Sessions(spark, str(tmp_path), "user", "time", gap=timedelta(minutes=30))
    first_batch = [
        (1, NOON, "a b"),
        (1, minutes_after_noon(60), "b c"),
        (1, minutes_after_noon(91), None),
        (None, NOON, "x"),
    ]
    assert run_batches_with_replay(job, POSTS_SCHEMA, first_batch).count() == 3
    assert rows(
        run_batches_with_replay(
            job, POSTS_SCHEMA, first_batch, [(1, minutes_after_noon(30), "d")]
        )
    ) == [
        (1, NOON, minutes_after_noon(60), 3, 4),
        (1, minutes_after_noon(91), minutes_after_noon(91), 1, 0),
    ]
    assert rows(job.items.read(), "started_at", "item") == [
        (NOON, item) for item in "abcd"
    ]


def test_late_posts_update_their_event_time_windows(spark, tmp_path):
    job = SlidingItemsets(
        spark, str(tmp_path), "time", 2, Threshold(0.6, min_count=2), max_len=2
    )
    next_day = NOON + timedelta(days=1)
    next_week = NOON + timedelta(days=7)
    first_batch = [
        (1, NOON, "a b"),
        (1, NOON, "a"),
        (1, next_week, "z"),
        (1, next_week, "z"),
    ]
    windows_df = run_batches_with_replay(
        job,
        POSTS_SCHEMA,
        first_batch,
        [(1, None, "a")],
        [(1, next_day, "b"), (1, next_day, "b")],
    )
    assert rows(windows_df) == [
        (date(2025, 3, 9), "a", 2, 2),
        (date(2025, 3, 10), "b", 3, 4),
        (date(2025, 3, 11), "b", 2, 2),
        (date(2025, 3, 16), "z", 2, 2),
        (date(2025, 3, 17), "z", 2, 2),
    ]


def test_late_post_weights_decay_by_event_time(spark, tmp_path):
    def make_post(day_offset):
        return 1, NOON + timedelta(days=day_offset), "b a"

    job = DecayedPairs(
        spark, str(tmp_path), "time", half_life=timedelta(days=7), min_count=2
    )
    scores_df = run_batches_with_replay(
        job,
        POSTS_SCHEMA,
        [(1, None, "a b")],
        [make_post(-700_000), make_post(7)],
        [make_post(14)],
        [make_post(0)],
    )
    assert rows(scores_df) == [("a", "b", 4, pytest.approx(0.25 + 0.5 + 1))]


def test_heavy_hitter_pairs_stay_within_error_bounds_with_few_counters(spark, tmp_path):
    def make_batch(noise_prefix, *lines):
        noise = (f"{noise_prefix}{index} other{index}" for index in range(90))
        return [(line,) for line in (*noise, *lines)]

    batches = (
        make_batch("x", "a b", *["c d"] * 9),
        make_batch("y", *["a b"] * 10),
        make_batch("z", *["b a"] * 10),
    )
    job = HeavyHitterPairs(spark, str(tmp_path), min_support=0.065, error=0.02)
    ((item_a, item_b, estimate),) = rows(
        run_batches_with_replay(job, "line string", *batches)
    )
    assert (item_a, item_b) == ("a", "b")
    assert 21 - 0.02 * 300 <= estimate <= 21
    assert job.counters.read().count() == 2


def test_heavy_hitter_tag_pairs_approximate_exact_counts(spark, training_tables):
    posts = [
        brute.tokens(post["line"])
        for post in read_table_rows(training_tables, "tag_lines")
    ]
    exact_counts = {
        items: count
        for items, count in brute.frequent(posts, 1, 2).items()
        if len(items) == 2
    }
    heavy_hitters_df = streams.stream_heavy_pairs(spark, training_tables)
    estimates = {
        (item_a, item_b): estimate
        for item_a, item_b, estimate in rows(heavy_hitters_df)
    }
    assert {
        pair for pair, count in exact_counts.items() if count >= 0.002 * len(posts)
    } <= estimates.keys()
    assert all(
        exact_counts[pair]
        >= 0.001 * len(posts)
        >= abs(exact_counts[pair] - estimates[pair])
        for pair in estimates
    )
