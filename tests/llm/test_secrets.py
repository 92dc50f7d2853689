"""Tests for trigram queries and secret detection against a naive scan. All credentials are fake."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketweave.llm import secrets, trigrams
from basketweave.llm.secrets import (
    GENERIC_RULES,
    MASK,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from tests.llm import corpus
from tests.support.results import rows

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "TEST" * 4
SECRETS_BY_KIND = {
    "github": "ghp_" + "Xy" * 18,
    "slack": "xoxb-" + "Test-" * 3,
    "stripe": "sk_live_" + "Xy" * 8,
    "google": "AIzaSy" + "Xyz" * 11,
    "jwt": ".".join(["eyJ" + "Xy" * 4] * 3),
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nXy==\n-----END TEST PRIVATE KEY-----",
}
PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "abc", "cab", "[ab]", "[^a]", ".", r"\d", "é", r"\b", "(?=a)"]
    ),
    lambda parts: st.one_of(
        st.lists(parts, min_size=2, max_size=4).map("".join),
        st.lists(parts, min_size=2, max_size=3).map("|".join).map("(?:{})".format),
        st.builds(
            "({}){}".format,
            parts,
            st.sampled_from(["?", "*", "+", "{2}", "{4}", "{2,3}"]),
        ),
    ),
    max_leaves=6,
)


def satisfies(text, query):
    term_matches = (
        term in text.lower() if isinstance(term, str) else satisfies(text, term)
        for term in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


def spans(df):
    return [[tuple(span) for span in row.secrets] for row in sorted(df.collect())]


@settings(deadline=None, max_examples=300)
@given(PATTERNS, st.randoms(use_true_random=True))
def test_trigram_query_has_no_false_negatives(pattern, rng):
    query = trigrams.build_trigram_query(pattern)
    parts = ["a", "b", "B", "abc", "cab", "1", "é", " "]
    texts = ("".join(rng.choices(parts, k=6)) for _ in range(99))
    assert all(
        satisfies(text, query) for text in texts if re.search(pattern, text, re.ASCII)
    )


def test_query_contains_required_trigrams():
    query = trigrams.build_trigram_query(r"(?i)api_?key\s*=\d+")
    assert query.trigrams == {"api", "pik", "ike", "pi_", "i_k", "_ke", "key"}
    assert satisfies("API_KEY", query) and not satisfies("an api key", query)
    queries = {
        rule.kind: trigrams.build_trigram_query(rule.pattern) for rule in secrets.RULES
    }
    unindexed = [kind for kind, query in queries.items() if not query.trigrams]
    assert unindexed == ["hex"]


def test_postings_include_every_trigram_across_chunks(spark):
    text = corpus.generate_prose(random.Random(1), 400)
    index = secrets.index_documents(corpus.documents(spark, [text, "ab", None]))
    expected = {text[start : start + 3].lower() for start in range(len(text) - 2)}
    assert [trigram for (trigram,) in rows(index, "trigram")] == sorted(expected)


def test_generic_spans_match_naive_scan(any_spark):
    rng = random.Random(3)
    parts = ["token", "PassWord", "api_key", "APIKEY", "ſecret"]
    parts += ["=", ": ", "'", "abc", "😀", "é ", "\n"]
    parts += [HEX[:12], HEX[:23], ACCESS, ACCESS[:-1], "passwd = ", 'secret":"']
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(600)]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        "token=token: abcdefg",
        "x" * 509 + "token=abcdef",
    ]
    actual_df = find_secrets(corpus.documents(any_spark, texts), GENERIC_RULES)
    assert spans(actual_df) == list(map(corpus.generic_secrets, texts))


def test_detects_each_known_secret_format(spark):
    texts = [f"é {secret} é" for secret in SECRETS_BY_KIND.values()] + [
        "at ftp://me:test-pw@host/x"
    ]
    expected = [
        [(kind, 2, 2 + len(secret))] for kind, secret in SECRETS_BY_KIND.items()
    ]
    actual_df = find_secrets(corpus.documents(spark, texts))
    assert spans(actual_df) == [*expected, [("url_password", 12, 19)]]


def test_indexed_rules_scan_only_candidates_and_unindexed_rules_scan_all(spark):
    df = corpus.documents(spark, [f"token={HEX}", f"secret={HEX}"])
    index = secrets.index_documents(df.where("doc_id = 0"))
    actual = spans(find_secrets(df, index=index))
    assert actual == [[("assign", 6, 38), ("hex", 6, 38)], [("hex", 7, 39)]]


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark):
    redactions = {
        f'😀 token = "{HEX}"﻿, then {ACCESS}': f'😀 token = "{MASK}"﻿, then {MASK}',
        f"{ACCESS}{HEX}﻿é{HEX} ": f"{MASK}﻿é{MASK} ",
        f"secret=x{HEX}y{HEX}z end": f"secret={MASK} end",
        "ftp://me:test-pw@host": f"ftp://me:{MASK}@host",
    }
    redacted_df = redact_secrets(
        corpus.documents(spark, [*redactions, *corpus.EDGE_CASE_TEXTS])
    )
    texts = [text for _, text in rows(redacted_df)]
    assert texts == [*redactions.values(), *corpus.EDGE_CASE_TEXTS]
    assert not any(spans(find_secrets(corpus.documents(spark, texts))))


def test_handles_long_text_with_many_secrets(spark):
    df = corpus.documents(spark, [f"é {HEX}\n" * 30_000 + "f" * 500_000])
    assert spans(find_secrets(df)) == [corpus.generic_secrets(df.first().text)]
    assert redact_secrets(df).first().text == f"é {MASK}\n" * 30_000 + MASK


def test_handles_null_ids_duplicates_extra_columns_and_empty_input(any_spark):
    records = [(None, ACCESS), (None, ACCESS), (1, ACCESS), (1, "clean")]
    df = corpus.with_extra_columns(corpus.documents(any_spark, records), "secrets")
    actual = find_secrets(df).collect()
    redacted_df = redact_secrets(df)
    assert sorted(len(row.secrets) for row in actual) == [0, 1, 1, 1]
    assert corpus.has_extra_columns(actual) and redacted_df.dtypes == df.dtypes
    assert "Python" not in corpus.get_physical_plan(redacted_df)
    assert find_secrets(corpus.documents(any_spark, [])).collect() == []


def test_rejects_rule_matching_empty_string():
    with pytest.raises(ValueError, match="empty"):
        SecretRule("anything", "a*")
