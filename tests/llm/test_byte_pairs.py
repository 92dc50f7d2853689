"""Tests for byte-level BPE, using tiktoken's whole-text encoding as the reference."""

from __future__ import annotations

import random

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from basketweave.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    split_at_safe_boundaries,
)
from basketweave.llm.queries import RANK_FILE
from basketweave.llm.vocabularies import resolve_vocabulary_path
from basketweave.sources.tables import create_small_dataframe
from tests.llm import corpus


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, resolve_vocabulary_path(RANK_FILE))


@settings(deadline=None, max_examples=500)
@given(st.text("sle1'.! \n\t\x1c ́é日", max_size=30), st.integers(1, 6))
def test_chunking_preserves_pretokenization_and_token_ids(text, chunk_size):
    chunks = list(split_at_safe_boundaries(text, chunk_size))
    encode = corpus.whole_text_encoding().encode_ordinary
    pretokens = [
        pretoken for chunk in chunks for pretoken in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert pretokens == regex.findall(SPLIT_PATTERN, text)
    assert sum(map(encode, chunks), []) == encode(text)


@pytest.mark.parametrize("part_characters", [3, 1 << 15])
def test_token_ids_match_tiktoken_and_round_trip(spark, codec, part_characters):
    long_texts = [
        corpus.generate_prose(random.Random(1), 40_000),
        "x" * 200_000,
        "a" + " \n" * 50_000 + " b",
    ]
    texts = [*corpus.EDGE_CASE_TEXTS, *long_texts, "one"]
    encoded_df = codec.encode(corpus.documents(spark, texts), part_characters)
    actual = sorted(codec.decode(encoded_df).collect())
    encode = corpus.whole_text_encoding().encode_ordinary
    assert [row.ids for row in actual] == [encode(text or "") for text in texts]
    assert [row.decoded for row in actual] == [(text or "").encode() for text in texts]


def test_encodes_whitespace_run_too_long_for_tiktoken(spark, codec):
    text = "a" + "\n" * 2_000_001 + "b"
    (row,) = (
        codec.encode(corpus.documents(spark, [text]))
        .select("ids")
        .toArrow()
        .to_pylist()
    )
    encode_token = corpus.whole_text_encoding().encode_single_token
    assert row["ids"] == [
        encode_token("a"),
        *[encode_token("\n\n")] * 1_000_000,
        encode_token("\n"),
        encode_token("b"),
    ]


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, codec):
    partial_emoji_ids = corpus.whole_text_encoding().encode_ordinary("😀")[:1]
    id_lists = [partial_emoji_ids, None, [], [60_000], [-1], [5, None]]
    decoded_df = codec.decode(
        create_small_dataframe(spark, enumerate(id_lists), "n int, ids array<long>")
    )
    expected = ["😀".encode()[:3], b"", b"", None, None, None]
    assert [row.decoded for row in sorted(decoded_df.collect())] == expected


def test_invalid_utf8_becomes_replacement_character(spark, codec):
    # The input deliberately contains an invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert codec.decode(codec.encode(invalid_df)).first().decoded == "a�b".encode()


def test_handles_duplicate_rows_null_ids_extra_columns_and_empty_input(spark, codec):
    df = corpus.with_extra_columns(
        corpus.documents(spark, [(None, "a")] * 2), "ids", "decoded"
    )
    actual = codec.decode(codec.encode(df)).collect()
    assert [(row.doc_id, row.decoded) for row in actual] == [(None, b"a")] * 2
    assert corpus.has_extra_columns(actual)
    assert codec.decode(codec.encode(corpus.documents(spark, []))).collect() == []


def test_round_trip_encodes_once_without_shuffle(spark, codec):
    plan = corpus.get_physical_plan(
        codec.decode(codec.encode(corpus.documents(spark, ["a"])))
    )
    assert len(regex.findall(r"\) ArrowEvalPython", plan)) == 2
    assert "Exchange" not in plan
