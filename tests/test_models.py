"""Tests for model invariants on small edge-case inputs and model quality on held-out data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow.parquet as pq
import pytest

from basketweave import Threshold
from basketweave.models.classifiers import PatternClassifier, RuleClassifier
from basketweave.models.recommenders import CooccurrenceModel
from basketweave.models.segments import segment_baskets
from basketweave.models.topics import MissionModel
from basketweave.models.vectors import find_nearest_items
from basketweave.plans.limits import TASK_BYTES
from basketweave.queries import learning
from basketweave.queries.datasets import FIRST_TEST_DAY
from basketweave.sources.tables import create_small_dataframe
from tests.support import brute
from tests.support.results import make_baskets_df, rows, read_table_rows
from tests.support.work import new_session_with_limit, measure_max_stage_tasks

TRAIN_TEST_CUTOFF = datetime.fromisoformat(FIRST_TEST_DAY)


@pytest.fixture(scope="module")
def receipts(training_tables):
    records = read_table_rows(training_tables, "basket_lines")
    return [{**receipt, "items": brute.tokens(receipt["line"])} for receipt in records]


def labelled(spark, examples):
    records = [
        (basket_id, list(items), label)
        for basket_id, (items, label) in enumerate(examples)
    ]
    return create_small_dataframe(
        spark, records, "basket_id long, items array<string>, label boolean"
    )


def rank_by_popularity(baskets):
    counts = Counter(item for items in baskets for item in set(items))
    return sorted(counts, key=lambda item: (-counts[item], item))


def top_unseen_items(ranking, seen_items, count):
    return list(islice((item for item in ranking if item not in seen_items), count))


def collect_recommendations(df, key_col):
    """Return the items for each key in rank order."""
    items_by_key = defaultdict(list)
    for key, rank, item in rows(df, key_col, "rank", "item"):
        items_by_key[key].append(item)
        assert rank == len(set(items_by_key[key]))
    return items_by_key


def test_rule_classifier_uses_best_matching_rule_or_majority_class(spark):
    examples = (
        [("ab", True)] * 4 + [("a", False)] * 3 + [("c", False)] * 2 + [("ab", None)]
    )
    train_df = labelled(spark, examples)
    model = RuleClassifier.fit(train_df, "label", Threshold(0.2), 2, Fraction(4, 5))
    predictions_df = model.predict(
        make_baskets_df(spark, [list("abc"), ["c"], ["a"], None])
    )
    assert rows(predictions_df) == [
        (0, True, "a b", 1.0),
        (1, False, "c", 1.0),
        (2, False, None, None),
        (3, False, None, None),
    ]


def test_pattern_features_let_linear_model_learn_xor(spark):
    examples = [("a", True), ("b", True), ("ab", False), ("", False), ("a", True)] * 10
    model = PatternClassifier.fit(
        labelled(spark, examples), "label", Threshold(0.1), max_len=2
    )
    test_baskets = [["a", "new"], ["b"], ["b", "a"], None, ["a", "a"]]
    predictions = rows(model.predict(make_baskets_df(spark, test_baskets)))
    assert [prediction for _, _, prediction in predictions] == [
        True,
        True,
        False,
        False,
        True,
    ]
    assert predictions[0][1] == predictions[4][1]
    assert dict(rows(model.patterns))["a b"] < 0


def test_pattern_classifier_uses_all_informative_features(spark):
    examples = [([f"item{i}"], i % 2 == 0) for i in range(600)]
    model = PatternClassifier.fit(
        labelled(spark, examples * 3), "label", Threshold(None, 3), 2
    )
    predictions_df = model.predict(
        make_baskets_df(spark, (items for items, _ in examples))
    )
    assert [row[2] for row in rows(predictions_df)] == [label for _, label in examples]


def test_classifier_trained_on_single_class_predicts_that_class(spark):
    model = PatternClassifier.fit(
        labelled(spark, [("a", True)] * 8), "label", Threshold(0.1), 2
    )
    assert rows(model.predict(make_baskets_df(spark, [["z"]]))) == [
        (0, pytest.approx(0.9), True)
    ]


def test_fault_prediction_accuracy_on_held_out_records(spark, training_tables):
    labels = {
        row["record_id"]: row["label"]
        for row in read_table_rows(training_tables, "trait_lines")
    }
    predictions = learning.pattern_feature_classifier(spark, training_tables).collect()
    labelled_rows = [row for row in predictions if labels[row["record_id"]] is not None]
    assert (
        np.mean(
            [row["prediction"] == labels[row["record_id"]] for row in labelled_rows]
        )
        >= 0.88
    )


def test_completion_prefers_cooccurring_items_and_falls_back_to_popularity(any_spark):
    train_baskets = (
        [["tea", "milk"]] * 30 + [["bread"]] * 50 + [["jam"]] * 40 + [[], None]
    )
    model = CooccurrenceModel.fit(make_baskets_df(any_spark, train_baskets))
    all_but_milk = ["tea", "jam", "bread"]
    test_baskets = [
        ["tea", "tea"],
        ["unsold"],
        None,
        all_but_milk,
        [*all_but_milk, "milk"],
    ]
    assert collect_recommendations(
        model.complete(make_baskets_df(any_spark, test_baskets), 2), "basket_id"
    ) == {
        0: ["milk", "bread"],
        1: ["bread", "jam"],
        2: ["bread", "jam"],
        3: ["milk"],
    }


def make_high_fanout_model_and_baskets(spark):
    """Return a model in which each of 40 items recommends all the others, and baskets to score.

    The baskets fit in one task, but their candidate recommendations need ten.
    """
    session = new_session_with_limit(spark, TASK_BYTES, 20_000)
    items = [f"part{i:02}" for i in range(40)]
    model = CooccurrenceModel.fit(
        make_baskets_df(session, [items] * 10 + [["bread"]] * 11)
    )
    return model, make_baskets_df(session, [items[:1]] * 300)


def test_completion_parallelism_scales_with_candidate_count(spark):
    model, baskets_df = make_high_fanout_model_and_baskets(spark)
    actual, n_tasks = measure_max_stage_tasks(
        spark, lambda: rows(model.complete(baskets_df, 1))
    )
    assert actual == [(basket_id, 1, "part01") for basket_id in range(300)]
    assert n_tasks >= 9


def test_recommendation_parallelism_scales_with_candidate_count(spark):
    model, baskets_df = make_high_fanout_model_and_baskets(spark)
    card_baskets_df = baskets_df.selectExpr("*", "basket_id % 290 AS card")
    actual, n_tasks = measure_max_stage_tasks(
        spark, lambda: rows(model.recommend(card_baskets_df, "card", 1))
    )
    assert actual == [(card, 1, "part01") for card in range(290)]
    assert n_tasks >= 9


def test_completion_beats_popularity_baseline_on_held_out_receipts(
    spark, training_tables, receipts
):
    dated = [receipt for receipt in receipts if receipt["sold_at"]]
    popular_items = rank_by_popularity(
        receipt["items"] for receipt in dated if receipt["sold_at"] < TRAIN_TEST_CUTOFF
    )
    test_baskets = {
        receipt["line_id"]: receipt["items"]
        for receipt in dated
        if receipt["sold_at"] >= TRAIN_TEST_CUTOFF and len(set(receipt["items"])) > 1
    }
    recommendations = collect_recommendations(
        learning.basket_completion_model(spark, training_tables), "line_id"
    )
    assert recommendations.keys() == test_baskets.keys()
    hits = baseline_hits = 0
    for line_id, items in test_baskets.items():
        input_items = set(items) - {items[-1]}
        assert len(set(recommendations[line_id]) - input_items) == 5
        hits += items[-1] in recommendations[line_id]
        baseline_hits += items[-1] in top_unseen_items(popular_items, input_items, 5)
    assert hits >= 1.5 * baseline_hits


def test_recommendations_beat_popularity_baseline_on_held_out_purchases(
    spark, training_tables, receipts
):
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    for receipt in receipts:
        if (
            receipt["shopper_id"] is not None
            and receipt["sold_at"]
            and receipt["items"]
        ):
            split = (
                train_items if receipt["sold_at"] < TRAIN_TEST_CUTOFF else test_items
            )
            split[receipt["shopper_id"]].update(receipt["items"])
    popular_items = rank_by_popularity(train_items.values())
    recommendations = collect_recommendations(
        learning.shopper_recommendations(spark, training_tables), "shopper_id"
    )
    assert recommendations.keys() == train_items.keys()
    hits = baseline_hits = 0
    for shopper, seen_items in train_items.items():
        assert len(set(recommendations[shopper]) - seen_items) == 10
        hits += len(test_items[shopper].intersection(recommendations[shopper]))
        baseline_hits += len(
            test_items[shopper].intersection(
                top_unseen_items(popular_items, seen_items, 10)
            )
        )
    assert hits > baseline_hits


def test_segments_have_low_inertia_and_exact_centroid_distances(spark, sample_tables):
    records = {
        record["record_id"]: frozenset(brute.tokens(record["line"]))
        for record in read_table_rows(sample_tables, "trait_lines")
    }
    ids, segments, distances = zip(
        *rows(learning.record_segments(spark, sample_tables))
    )
    traits = sorted(frozenset.union(*records.values()))
    points = np.array(
        [[trait in records[record_id] for trait in traits] for record_id in ids], float
    )
    centroids = np.array(
        [points[np.equal(segments, segment)].mean(axis=0) for segment in segments]
    )
    assert list(ids) == sorted(records)
    assert set(segments) <= set(range(1, 9))
    assert len({*zip(map(records.get, ids), segments)}) == len(set(records.values()))
    assert distances == pytest.approx(((points - centroids) ** 2).sum(axis=1))
    assert sum(distances) <= 0.65 * ((points - points.mean(axis=0)) ** 2).sum()


def test_fewer_distinct_baskets_than_segments(spark):
    assignments = rows(
        segment_baskets(
            make_baskets_df(spark, [["a"], ["a", "a"], [], None]), n_segments=8
        )
    )
    assert [distance for _, _, distance in assignments] == [0, 0, 0, 0]


@pytest.mark.parametrize("n_records", [1, 2, 3, 5, 7])
def test_fewer_wide_records_than_segments(spark, sample_tables, tmp_path, n_records):
    records = pq.read_table(f"{sample_tables}/trait_lines.parquet")[:n_records]
    pq.write_table(records, tmp_path / "trait_lines.parquet")
    actual = rows(
        learning.record_segments(spark, str(tmp_path)), "record_id", "distance"
    )
    assert actual == [
        (record_id, 0) for record_id in sorted(records["record_id"].to_pylist())
    ]


@pytest.mark.parametrize("most_dimensions", [4150, 1 << 18])
def test_finds_segments_that_differ_only_in_rarest_items(spark, most_dimensions):
    common_items = [f"common{i}" for i in range(4100)]
    baskets = [
        [*common_items, *(f"{i % 3}-{rare_id}" for rare_id in range(32))]
        for i in range(12)
    ]
    assignments = rows(
        segment_baskets(make_baskets_df(spark, baskets), 3, most_dimensions)
    )
    assert (
        len({(i % 3, segment) for i, segment, _ in assignments})
        == len({row[1] for row in assignments})
        == 3
    )
    assert [distance for _, _, distance in assignments] == [0] * 12


@pytest.mark.parametrize("block_size", [3, 100])
def test_nearest_items_are_exact_across_blocks(spark, block_size):
    matrix = np.random.default_rng(1).normal(size=(12, 4))
    matrix[7] = matrix[2]
    names = "abcdefghijkl"
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = []
    for name, cosines in zip(names, (unit_vectors @ unit_vectors.T).round(10)):
        neighbours = sorted(
            (-cosine, other) for other, cosine in zip(names, cosines) if other != name
        )
        expected += [
            (name, rank, other, pytest.approx(-neg_cosine))
            for rank, (neg_cosine, other) in enumerate(neighbours[:3], start=1)
        ]
    vectors_df = create_small_dataframe(
        spark, zip(names, matrix.tolist()), "item string, vector array<double>"
    )
    assert rows(find_nearest_items(vectors_df, 3, block_size)) == expected


def test_nearest_neighbour_items_have_high_lift(spark, training_tables, receipts):
    line_ids_by_item = defaultdict(set)
    for receipt in receipts:
        for item in receipt["items"]:
            line_ids_by_item[item].add(receipt["line_id"])
    frequent_items = [
        item
        for item, ids in line_ids_by_item.items()
        if len(ids) >= 0.002 * len(receipts)
    ]
    neighbours = rows(
        learning.item_vector_neighbours(spark, training_tables), "item", "other"
    )
    pairs = [
        (line_ids_by_item[item], line_ids_by_item[other]) for item, other in neighbours
    ]
    lifts = [
        len(ids_a & ids_b) * len(receipts) / (len(ids_a) * len(ids_b))
        for ids_a, ids_b in pairs
    ]
    assert Counter(item for item, _ in neighbours) == dict.fromkeys(frequent_items, 5)
    assert np.median(lifts) >= 2


def test_mission_model_recovers_known_topics_and_infers_mixtures(spark):
    baskets = [list("abc"), list("xyz")] * 40 + [[], None]
    model = MissionModel.fit(make_baskets_df(spark, baskets), n_missions=2)
    top_items = collect_recommendations(model.typical_items(3), "mission")
    assert sorted(map(sorted, top_items.values())) == [list("abc"), list("xyz")]

    test_df = make_baskets_df(spark, [list("abc"), list("abcxyz"), ["unsold"]])
    single_topic, mixed, unknown = (
        row["shares"] for row in sorted(model.mixes(test_df).collect())
    )
    assert max(single_topic) > 0.8
    assert mixed == pytest.approx([0.5, 0.5], abs=0.05)
    assert unknown == [0, 0]


def test_items_sharing_a_dimension_split_its_probability(spark):
    baskets_df = make_baskets_df(spark, [list("abc"), list("axyz")] * 5)
    model = MissionModel.fit(baskets_df, n_missions=2, n_passes=2, most_dimensions=4)
    probabilities = rows(
        model.item_probabilities().where("mission = 1"), "item", "probability"
    )
    assert [item for item, _ in probabilities] == list("abcxyz")
    assert sum(probability for _, probability in probabilities) == pytest.approx(1)


def test_topic_shares_sum_to_one_for_every_non_empty_receipt(
    spark, training_tables, receipts
):
    assert len({item for receipt in receipts for item in receipt["items"]}) > 4096
    totals_df = (
        learning.basket_topics(spark, training_tables).groupBy("line_id").sum("share")
    )
    expected = {
        receipt["line_id"]: pytest.approx(1) for receipt in receipts if receipt["items"]
    }
    assert dict(totals_df.collect()) == expected
