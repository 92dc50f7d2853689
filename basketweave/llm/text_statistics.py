"""Language-agnostic text features for quality classification. No word list is required."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from basketweave.llm.batches import (
    WordSpans,
    make_word_byte_table,
    deduplicate_segments,
    apply_in_slices,
    counts_to_segment_ids,
)
from basketweave.llm.columns import text_or_empty

_CHARACTER_CLASSES = (
    "lower_case",
    "upper_case",
    "digits",
    "spaces",
    "stops",
    "symbols",
)
STATISTICS = (
    "words",
    "word_length",
    "line_length",
    *_CHARACTER_CLASSES,
    "short_words",
    "doubled_words",
    "repeated_words",
    "repeated_phrases",
    "repeated_lines",
)
# Common sentence punctuation. All other punctuation is classified as symbols.
_PUNCTUATION = ".,;。、，"
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3
_NON_NEWLINE_BYTES = make_word_byte_table(b"\r\n")


def text_statistics(column: str = "text") -> Column:
    """Compute the ``STATISTICS`` feature array over the full text.

    The first feature is 0 only if the text has no words. Counts and lengths are log-transformed and
    ratios use the arcsine square root transform, making both approximately normally distributed.
    """
    return apply_in_slices(
        lambda: _compute_statistics,
        make_valid_utf8(text_or_empty(column)),
        "array<double>",
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = WordSpans.of(texts)
    lines = WordSpans.of(texts, _NON_NEWLINE_BYTES)
    class_counts = _count_character_classes(texts.to_pylist())
    n_characters = class_counts.sum(axis=1)
    text_ids, hashes = words.owners(), words.hashes()
    short_word_text_ids = text_ids[words.ends - words.starts <= _SHORT_WORD_BYTES]
    doubled_word_text_ids = text_ids[1:][
        (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    features = np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(n_characters / np.maximum(words.counts, 1)),
            np.log1p(words.counts / np.maximum(lines.counts, 1)),
            *(_arcsine_ratio(counts, n_characters) for counts in class_counts.T),
            _arcsine_ratio(
                np.bincount(short_word_text_ids, minlength=len(texts)), words.counts
            ),
            _arcsine_ratio(
                np.bincount(doubled_word_text_ids, minlength=len(texts)), words.counts
            ),
            _arcsine_duplicate_ratio(hashes, words.counts),
            _arcsine_duplicate_ratio(*words.shingles(_PHRASE_WORDS)),
            _arcsine_duplicate_ratio(lines.hashes(), lines.counts),
        ]
    )
    offsets = np.arange(0, features.size + 1, len(STATISTICS), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, features.ravel())


def _count_character_classes(texts: list[str]) -> np.ndarray:
    """Count each text's characters by character class."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_lookup[code_points] = 1
    distinct_code_points = np.flatnonzero(class_lookup)
    class_lookup[distinct_code_points] = [
        _CHARACTER_CLASSES.index(_classify_character(chr(code)))
        for code in distinct_code_points
    ]
    bin_ids = (
        counts_to_segment_ids(np.array(list(map(len, texts)))) * len(_CHARACTER_CLASSES)
        + class_lookup[code_points]
    )
    return np.bincount(bin_ids, minlength=len(texts) * len(_CHARACTER_CLASSES)).reshape(
        -1, len(_CHARACTER_CLASSES)
    )


def _classify_character(character: str) -> str:
    if character.isspace():
        return "spaces"
    if character.isnumeric():
        return "digits"
    if unicodedata.category(character)[0] in "LM":
        return "upper_case" if character.isupper() else "lower_case"
    return "stops" if character in _PUNCTUATION else "symbols"


def _arcsine_duplicate_ratio(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return _arcsine_ratio(counts - deduplicate_segments(hashes, counts)[1], counts)


def _arcsine_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.arcsin(np.sqrt(numerator / np.maximum(denominator, 1)))
