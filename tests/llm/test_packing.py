"""Tests for sequence packing: window placement rules and a lossless token id round trip."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketweave.llm import packing, token_ids
from basketweave.llm.packing import (
    SequencePacker,
    PackingConfig,
    DocumentPiece,
    pack_documents,
    explode_sequence_pieces,
)
from basketweave.llm.queries import TOKENIZER_FILE
from basketweave.llm.vocabularies import read_vocabulary, resolve_vocabulary_path
from tests.llm import corpus
from tests.support.results import rows


def pack_lengths(packer, *lengths):
    """Pack documents of the given lengths and return the piece lengths of each emitted window."""
    pieces = (DocumentPiece(None, length, 0, np.zeros(length)) for length in lengths)
    return [contents(window) for piece in pieces for window in packer.place(piece)]


def contents(window):
    return [len(piece.ids) for piece in window.pieces]


def pack(df, config):
    return pack_documents(df, resolve_vocabulary_path(TOKENIZER_FILE), config)


def test_places_pieces_by_best_fit_and_evicts_fullest_window():
    packer = SequencePacker(PackingConfig(10, 1, open_windows=2, most_padding=10))
    assert pack_lengths(packer, 5, 7, 2) == []
    assert list(map(contents, packer.open)) == [[7, 2], [5]]
    assert pack_lengths(packer, 6) == [[7, 2]]
    assert pack_lengths(packer, 24) == [[10], [10], [6, 4]]


def test_fills_window_exceeding_padding_limit_before_emitting():
    packer = SequencePacker(PackingConfig(10, 1, open_windows=1, most_padding=1))
    assert pack_lengths(packer, 7, 6, 6, 5) == [[7, 3], [3, 6]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 50)), st.integers(1, 5), st.integers(0, 20))
def test_open_windows_and_padding_stay_within_limits(
    lengths, max_open_windows, max_padding
):
    packer, windows = (
        SequencePacker(PackingConfig(20, 1, max_open_windows, max_padding)),
        [],
    )
    for length in lengths:
        windows += pack_lengths(packer, length)
        assert len(packer.open) <= max_open_windows
    windows += map(contents, packer.finish())
    assert sum(map(sum, windows)) == sum(lengths)
    assert all(min(window) > 0 and sum(window) <= 20 for window in windows)
    assert all(20 - sum(window) <= max_padding for window in windows[:-1])


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_batch_encoding_matches_whole_text_encoding(monkeypatch, name):
    monkeypatch.setattr(token_ids, "_MOST_KNOWN_WORDS", 40)
    encode = token_ids.build_encoder(read_vocabulary(resolve_vocabulary_path(name)))
    rng = random.Random(1)
    alphabet = [*"sle1'.!   \n\t\x1c\x7f  ́é日€", "'ll", "word"]
    batches = [
        ["".join(rng.choices(alphabet, k=n % 20)) for n in range(200)]
        for _ in range(20)
    ]
    for texts in [[""], corpus.EDGE_CASE_TEXTS[1:], *batches]:
        expected = [corpus.token_ids(text, name) for text in texts]
        assert encode(pa.array(texts)).to_pylist() == expected


def test_encoding_handles_word_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        token_ids.WordSpans, "hashes", lambda words: words.starts.astype("u8") * 0
    )
    encode = token_ids.build_encoder(
        read_vocabulary(resolve_vocabulary_path(TOKENIZER_FILE))
    )
    for text in ["one two three", "three two four", "one two three"]:
        assert encode(pa.array([text])).to_pylist() == [corpus.token_ids(text)]


def test_each_token_is_packed_exactly_once_after_multilevel_merge(spark, monkeypatch):
    monkeypatch.setattr(packing, "_FAN_IN", 2)
    rng = random.Random(2)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(corpus.generate_prose(rng, n % 50) for n in range(300)),
    ]
    texts.append(corpus.generate_prose(rng, 30_000))
    sequences_df = pack(
        corpus.documents(spark, texts).repartition(6), PackingConfig(64, 1, 3, 2)
    )

    ids_by_document = defaultdict(list)
    bytes_by_sequence = defaultdict(bytes)
    pieces = explode_sequence_pieces(sequences_df).collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, 4 * piece.length) == (
            len(ids_by_document[piece.doc_id]),
            len(piece.ids),
        )
        ids_by_document[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert 4 * piece.offset == len(bytes_by_sequence[piece.sequence_id])
        assert piece.doc_tokens == len(ids_by_document[piece.doc_id])
        bytes_by_sequence[piece.sequence_id] += piece.ids
    assert ids_by_document == {
        doc_id: [*corpus.token_ids(text), 1] for doc_id, text in enumerate(texts)
    }
    assert sorted(bytes_by_sequence.items()) == rows(sequences_df, "sequence_id", "ids")
    lengths = sorted(len(ids) // 4 for ids in bytes_by_sequence.values())
    assert 62 <= lengths[1] <= lengths[-1] == 64


def test_handles_null_ids_duplicate_rows_extra_columns_and_empty_input(spark):
    records = [(None, "a"), (1, None), (1, None)]
    df = corpus.with_extra_columns(
        corpus.documents(spark, records), "ids", "pieces", "number"
    )
    pieces_df = explode_sequence_pieces(pack(df, PackingConfig(8, 1)))
    assert rows(pieces_df, "doc_id", "length") == [(None, 2), (1, 1), (1, 1)]
    assert len(set(rows(pieces_df, "sequence_id"))) == 1
    assert pack(corpus.documents(spark, []), PackingConfig(8, 1)).collect() == []
