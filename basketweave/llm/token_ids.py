"""Batch encoding of texts to token ids using a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from basketweave.llm.batches import (
    BatchFunction,
    WordSpans,
    to_byte_buffer,
    counts_to_offsets,
    from_byte_buffer,
)

_IDS_TYPE = pa.large_list(pa.uint32())
_MOST_KNOWN_WORDS = 500_000
_RUN_BYTES = 512

_BYTES = np.arange(256)
_IS_LETTER = (_BYTES | 0x20 >= ord("a")) & (_BYTES | 0x20 <= ord("z"))
_IS_ASCII_NON_LETTER = (_BYTES < 0x80) & ~_IS_LETTER
# Exclude the four UTF-8 lead bytes that can start a non-ASCII whitespace character.
_IS_VISIBLE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_WORD_AFFIX_KEYS = ("end_of_word_suffix", "continuing_subword_prefix")


def build_encoder(tokenizer_json: str) -> BatchFunction:
    """Build an encoder from texts to token ids. Special tokens are neither added nor recognised."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = None
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _encodes_words_separately(json.loads(tokenizer_json)):
        return _WordCache(tokenizer).encode

    def encode(texts: pa.Array) -> pa.Array:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], _IDS_TYPE)

    return encode


def _encodes_words_separately(config: dict) -> bool:
    """Check for plain byte-level BPE, where a word's token ids do not depend on its neighbours."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(map(config["model"].get, _WORD_AFFIX_KEYS))
        and all(token["special"] for token in config["added_tokens"])
    )


class _WordCache:
    """Caches the token ids of each distinct word, which makes encoding several times faster.

    Texts are split only where the tokenizer also splits: before a space followed by a visible
    character, and between an ASCII letter and a following ASCII non-letter.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # Sorted hashes map to indices of cached words. The cache starts with only the empty word.
        self._words = pa.array([b""], pa.large_binary())
        self._ids = pa.array([[]], _IDS_TYPE)
        self._hashes = np.zeros(1, np.uint64)
        self._places = np.zeros(1, np.int32)

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & _lookup_byte_flags(
            data, _IS_VISIBLE
        )[1:]
        is_boundary[1:-1] |= (
            _lookup_byte_flags(data, _IS_LETTER)[:-1]
            & _lookup_byte_flags(data, _IS_ASCII_NON_LETTER)[1:]
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = from_byte_buffer(data, word_offsets).dictionary_encode()
        ids_by_word = self._look_up(words.dictionary).take(words.indices)
        token_offsets = ids_by_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, offsets)
        ]
        return pa.LargeListArray.from_arrays(token_offsets, ids_by_word.values)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words. Misses are encoded, and cached if there is room."""
        data, offsets = to_byte_buffer(words)
        hashes = WordSpans(
            data, offsets[:-1], offsets[1:], np.array([len(words)])
        ).hashes()
        order = np.argsort(hashes)
        words, hashes = words.take(order), hashes[order]
        slots = np.searchsorted(self._hashes, hashes)
        cache_indices = self._places.take(slots, mode="clip")
        misses = np.flatnonzero(pc.not_equal(self._words.take(cache_indices), words))
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, self._encode_words(words.take(misses))])
        if len(self._words) < _MOST_KNOWN_WORDS:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                ids,
            )
            self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
            self._places = np.insert(self._places, slots[misses], cache_indices[misses])
        return ids.take(cache_indices[np.argsort(order)])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating space-prefixed ones to reduce tokenizer calls.

        The resulting token ids are split back into words by byte length.
        """
        data, offsets = to_byte_buffer(words)
        starts = offsets[:-1]
        has_leading_space = (data[starts] == ord(" ")) & (np.diff(offsets) > 1)
        can_concatenate = (
            has_leading_space & _IS_VISIBLE[data.take(starts + 1, mode="clip")]
        )
        is_run_start = ~can_concatenate | (
            np.diff(starts // _RUN_BYTES, prepend=-1) > 0
        )
        runs = from_byte_buffer(data, np.append(starts[is_run_start], len(data))).cast(
            pa.large_string()
        )
        encode = self._tokenizer.encode_batch_fast
        ids = (
            encode([run], add_special_tokens=False)[0].ids for run in runs.to_pylist()
        )
        flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
        token_offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[flat_ids]), offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, flat_ids)


def _lookup_byte_flags(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return ``table[data]`` for a byte array, several times faster than NumPy indexing."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), bool)
