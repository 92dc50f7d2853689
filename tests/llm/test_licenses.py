"""Tests for license detection: match positions, fuzzy matching and required key phrases."""

from __future__ import annotations

import random
import re

import pytest

from basketweave.llm.license_templates import (
    MENTION_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from basketweave.llm.licenses import find_licenses
from tests.llm import corpus

GRANT_TEMPLATE = LicenseTemplate(
    "grant", "{Leave is granted} to anyone at all who asks {to copy this work} freely"
)


def matches(spark, texts, *args):
    scanned_df = find_licenses(corpus.documents(spark, texts), *args)
    return [row.licenses for row in sorted(scanned_df.collect())]


def test_finds_all_mentions_as_consecutive_words(spark):
    rng = random.Random(1)
    parts = [
        "CC",
        "by",
        "cc-BY",
        "General Public",
        "license",
        "all",
        "Rights_reserved",
        "é",
        "2",
    ]
    texts = [
        "".join(
            part + rng.choice([" ", "\n", "--", "", " "])
            for part in rng.choices(parts, k=9)
        )
        for _ in range(400)
    ]
    texts += [
        "ends with cc",
        "by then",
        *corpus.EDGE_CASE_TEXTS,
        "cc by " * 20_000 + "x" * 10**6,
    ]
    actual = sorted(
        find_licenses(corpus.documents(spark, texts), MENTION_TEMPLATES).collect()
    )
    phrases = [
        mention.wording.strip("{}").lower().split() for mention in MENTION_TEMPLATES
    ]
    for text, row in zip(texts, actual, strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(text))
        expected = [
            (
                start,
                template_id,
                MENTION_TEMPLATES[template_id].label,
                start + len(phrase),
                1.0,
            )
            for start in range(len(words))
            for template_id, phrase in enumerate(phrases)
            if words[start : start + len(phrase)] == phrase
        ]
        assert (row.n_words, list(map(tuple, row.licenses))) == (len(words), expected)


def test_fuzzy_match_requires_exact_key_phrases_within_distance_limit(spark):
    texts = [
        "Note: leave is GRANTED to anyone at all who asks to copy this work freely.",
        "leave is granted, since 2024, to anyone who asks nicely to copy this work",
        "leave is granted to anyone at all who asks to copy that work freely",
        f"leave is granted to anyone at all who asks{' and asks' * 5} to copy this work freely",
        "to copy this work freely leave is granted to anyone at all who asks",
        "leave is granted x x x x x x to copy this work",
    ]
    actual = [
        [(m.start, m.end, m.score) for m in licenses]
        for licenses in matches(spark, texts, [GRANT_TEMPLATE])
    ]
    assert actual == [[(1, 14, 1.0)], [(0, 14, 11 / 14)], [], [], [], []]


def test_each_notice_template_matches_its_own_text(spark):
    texts = [
        f"Some words. {re.sub('[{}]', '', notice.wording)} More."
        for notice in NOTICE_TEMPLATES
    ]
    for template_id, licenses in enumerate(matches(spark, texts, NOTICE_TEMPLATES)):
        assert (template_id, 1.0) in {
            (match.template, match.score) for match in licenses
        }
        assert {match.label for match in licenses} == {
            NOTICE_TEMPLATES[template_id].label
        }


@pytest.mark.parametrize("common", ["leave is to copy", "granted this work"])
def test_matches_are_independent_of_other_documents(spark, common):
    notice = re.sub("[{}]", "", GRANT_TEMPLATE.wording)
    actual = matches(spark, [notice, *[common] * 5], [GRANT_TEMPLATE])
    assert list(map(len, actual)) == [1, 0, 0, 0, 0, 0]


def test_handles_null_ids_duplicate_rows_extra_columns_and_empty_input(spark):
    df = corpus.with_extra_columns(
        corpus.documents(spark, [(None, "MIT license")] * 2), "n_words"
    )
    actual = find_licenses(df).collect()
    assert [(row.n_words, row.licenses[0].label) for row in actual] == [(2, "mit")] * 2
    assert corpus.has_extra_columns(actual)
    assert matches(spark, []) == []
    assert matches(spark, [None, "no such words"]) == [[], []]


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        matches(spark, ["x"], [LicenseTemplate("vague", "some words")])
