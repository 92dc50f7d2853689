"""Tests for the quality classifier: feature extraction, scoring and edge cases."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from basketweave.llm.quality import extract_quality_features, fit_quality_model
from basketweave.llm.text_statistics import STATISTICS, text_statistics
from basketweave.sources.tables import create_small_dataframe
from tests.llm import corpus
from tests.support.results import rows


def generate_labelled_examples(seed, count):
    """Generate clean prose labelled 1 and deliberately corrupted prose labelled 0."""
    rng = random.Random(seed)
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", "### "),
        lambda text: " ".join(text.split()[:3] * 30),
    ]
    texts = [corpus.generate_prose(rng, rng.randint(30, 300)) for _ in range(count)]
    return [
        (text, 1) if i % 4 else (rng.choice(corruptions)(text), 0)
        for i, text in enumerate(texts)
    ]


def fit(spark, texts, labels):
    labels_df = create_small_dataframe(spark, labels, "doc_id long, quality int")
    return fit_quality_model(
        extract_quality_features(corpus.documents(spark, texts), labels_df), labels_df
    )


def scores(model, spark, texts):
    scored_df = model.score(corpus.documents(spark, texts))
    return [score for _, score in rows(scored_df, "doc_id", "score")]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labelled_examples(1, 200))
    return fit(spark, texts, enumerate(labels))


def test_text_statistics_match_hand_computed_values(spark):
    df = corpus.documents(spark, ["Éa b 12\n#word. #word.\nÉa b 12"])
    (actual,) = df.select(text_statistics()).first()
    sizes = {"words": 8, "word_length": 29 / 8, "line_length": 8 / 3}
    char_counts = {
        "lower_case": 12,
        "upper_case": 2,
        "digits": 4,
        "spaces": 7,
        "stops": 2,
        "symbols": 2,
    }
    word_counts = {"short_words": 6, "doubled_words": 1, "repeated_words": 4}
    ratios = {name: count / 29 for name, count in char_counts.items()}
    ratios |= {name: count / 8 for name, count in word_counts.items()}
    ratios |= {"repeated_phrases": 1 / 6, "repeated_lines": 1 / 3}
    expected = {name: math.log1p(size) for name, size in sizes.items()}
    expected |= {name: math.asin(ratio**0.5) for name, ratio in ratios.items()}
    assert dict(zip(STATISTICS, actual)) == pytest.approx(expected)


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(1)
    labels = np.arange(300) % 3 > 0
    points = (
        9 + rng.normal(size=(300, len(STATISTICS))) * np.where(labels, 1, 1.3)[:, None]
    )
    schema = "doc_id long, statistics array<double>"
    features_df = create_small_dataframe(spark, enumerate(points.tolist()), schema)
    labels_df = create_small_dataframe(
        spark, enumerate(labels.astype(int).tolist()), "doc_id long, quality int"
    )
    fitted_model = fit_quality_model(features_df, labels_df, pooling=0.3, shrinkage=0.1)

    samples_by_class = [points[~labels], points[labels]]
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in samples_by_class
    ) / len(points)
    densities = []
    for samples in samples_by_class:
        blended_cov = 0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov
        shrunk_cov = 0.9 * blended_cov + 0.1 * np.diag(points.var(0))
        deviations = points - samples.mean(axis=0)
        mahalanobis_sq = (deviations @ np.linalg.inv(shrunk_cov) * deviations).sum(
            axis=1
        )
        densities.append(
            len(samples)
            * np.exp(-mahalanobis_sq / 2)
            / np.linalg.det(shrunk_cov) ** 0.5
        )
    actual = rows(
        features_df.select("doc_id", fitted_model.probability(features_df.statistics))
    )
    assert [score for _, score in actual] == pytest.approx(
        densities[1] / sum(densities)
    )


def test_extracts_features_for_all_labelled_documents_regardless_of_prefilter_size(
    spark, cramped_spark
):
    def get_feature_doc_ids(session):
        labels_df = create_small_dataframe(
            session, [(3, 1), (7, 0), (7, 0)], "doc_id int, quality int"
        )
        docs_df = corpus.with_extra_columns(corpus.documents(session, ["a"] * 500))
        return {
            row.doc_id
            for row in extract_quality_features(
                docs_df, corpus.with_extra_columns(labels_df)
            ).collect()
        }

    assert get_feature_doc_ids(spark) == {3, 7} < get_feature_doc_ids(cramped_spark)


def test_classifies_held_out_documents_accurately(spark, model):
    texts, labels = zip(*generate_labelled_examples(2, 200))
    assert np.mean(np.greater_equal(scores(model, spark, texts), 0.7) == labels) >= 0.98


def test_scores_edge_case_texts_and_does_not_truncate_long_text(spark, model):
    clean_text = corpus.generate_prose(random.Random(3), 300)
    actual = scores(
        model,
        spark,
        [*corpus.EDGE_CASE_TEXTS, clean_text, clean_text + " BUY###" * 300_000],
    )
    assert actual[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in actual)
    assert actual[-2] > 0.99 and actual[-1] < 0.01


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], 1),
        ([(0, 1)], 1),
        ([(0, 0), (0, 0)], 0),
        ([(None, 0), (0, None), (0, 7), (1, 0)], 1),
    ]
    + [([(0, 0), (0, 1), (0, 1)], 0.5)],
)
def test_handles_sparse_null_and_conflicting_labels(spark, labels, expected):
    texts = ["some words", None]
    assert scores(fit(spark, texts, labels), spark, texts) == [expected, 0]


def test_handles_null_ids_duplicate_rows_extra_columns_and_empty_input(spark, model):
    clean_text = corpus.generate_prose(random.Random(4), 100)
    records = [(None, clean_text), (None, clean_text), (1, None)]
    df = corpus.with_extra_columns(corpus.documents(spark, records), "score")
    filtered_df = model.keep_good(df)
    assert (
        rows(filtered_df, "doc_id", "text", "score")
        == [(None, clean_text, "score")] * 2
    )
    assert corpus.has_extra_columns(filtered_df.collect()) and corpus.has_extra_columns(
        model.score(df).collect()
    )
    assert scores(fit(spark, [], []), spark, []) == []
