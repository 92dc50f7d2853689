"""Licence notice detection using a positional index of each template's rarest words.

A first pass computes the document frequency of every template word. Each key phrase is then
indexed by its anchor (the word with the highest IDF) and that word's offset in the template. Every
occurrence of an anchor in a document gives a candidate template start. Key phrases are verified
word for word, and the surrounding text scored, only where all of them agree on a start. Key
phrases are mandatory, so corpus frequencies affect performance but never the results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from basketweave.llm.batches import (
    WordSpans,
    make_word_byte_table,
    counts_to_offsets,
    deduplicate_segments,
    apply_in_slices,
)
from basketweave.llm.columns import text_or_empty, with_struct_fields
from basketweave.llm.license_templates import TEMPLATES, LicenseTemplate

_WORD_REGEX = re.compile(rb"[0-9a-z\x80-\xff]+")
_WORD_BYTES = make_word_byte_table(_WORD_REGEX.sub(b"", bytes(range(256))))
# Word positions are offset by this stride per text, so a match cannot span two texts.
_TEXT_STRIDE = 1 << 32
_RESULT_TYPE = (
    "n_words long, "
    "licenses array<struct<start: long, template: int, label: string, end: long, score: double>>"
)
_MATCH_TYPE = pa.struct(
    {
        "start": "int64",
        "template": "int32",
        "label": "string",
        "end": "int64",
        "score": "float64",
    }
)


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    slack: int = 8,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of ``start, template, label, end, score``.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters, indexed
    from 0. A match spans its first through last key phrase, each of which may be up to ``slack``
    words from its position in the template. ``template`` is an index into ``templates`` and
    ``score`` is the fraction of the template's words found in order. Matches may overlap and are
    sorted by start, then template.

    All rows are preserved. Null or empty texts have no words or matches, long texts are scanned in
    full, and duplicate rows get identical matches. Other columns pass through unchanged unless
    named ``n_words`` or ``licenses``. Empty input returns an empty DataFrame.
    """
    template_words = [_words(template.wording) for template in templates]
    vocabulary = sorted({word for words in template_words for word in words})
    frequencies = _count_document_frequencies(documents, vocabulary)
    indexed = [
        _IndexedTemplate.of(template, vocabulary, frequencies) for template in templates
    ]
    scan = partial(_scan, vocabulary=vocabulary, templates=indexed, slack=slack)
    return with_struct_fields(
        documents, apply_in_slices(lambda: scan, text_or_empty(), _RESULT_TYPE)
    )


@dataclass(frozen=True)
class _KeyPhrase:
    """A key phrase's offset in its template, its word codes, and the index of its rarest word."""

    offset: int
    codes: list[int]
    anchor: int


@dataclass(frozen=True)
class _IndexedTemplate:
    template: LicenseTemplate
    codes: list[int]
    phrases: list[_KeyPhrase]

    @classmethod
    def of(
        cls, template: LicenseTemplate, vocabulary: list[bytes], frequencies: np.ndarray
    ) -> _IndexedTemplate:
        codes, phrases = [], []
        for i, segment in enumerate(re.split("[{}]", template.wording)):
            segment_codes = list(map(vocabulary.index, _words(segment)))
            if i % 2 and segment_codes:
                phrases.append(
                    _KeyPhrase(
                        len(codes),
                        segment_codes,
                        int(frequencies[segment_codes].argmin()),
                    )
                )
            codes += segment_codes
        if not phrases:
            raise ValueError(f"a template of {template.label!r} has no key phrase")
        return cls(template, codes, phrases)


class _EncodedTexts:
    """Vocabulary words in a batch of texts, as ``codes`` with ascending positions in ``places``."""

    def __init__(self, texts: pa.Array, vocabulary: list[bytes]):
        words = WordSpans.of(pc.ascii_lower(texts), _WORD_BYTES)
        vocab_array = pa.array(vocabulary, pa.large_binary())
        codes = pc.index_in(words.strings(), vocab_array).fill_null(-1).to_numpy()
        hit_indices = np.flatnonzero(codes >= 0)
        self.n_words = words.counts
        self.owners = words.owners()[hit_indices]
        self.codes = codes[hit_indices]
        self.places = (
            self.owners * _TEXT_STRIDE
            + hit_indices
            - counts_to_offsets(words.counts)[self.owners]
        )

    def implied_starts(self, phrase: _KeyPhrase) -> np.ndarray:
        """Return a candidate template start for each occurrence of the phrase's anchor word."""
        anchors = self.places[self.codes == phrase.codes[phrase.anchor]]
        return anchors - phrase.anchor - phrase.offset

    def verified(self, phrase: _KeyPhrase, starts: np.ndarray) -> np.ndarray:
        """Return the candidate starts where the whole phrase matches at its expected offset."""
        for offset, code in enumerate(phrase.codes, phrase.offset):
            idx = np.searchsorted(self.places, starts + offset).clip(
                max=len(self.places) - 1
            )
            starts = starts[
                (self.places[idx] == starts + offset) & (self.codes[idx] == code)
            ]
        return starts

    def between(self, start: int, end: int) -> list[int]:
        """Return the word codes at positions in ``[start, end)``."""
        return self.codes[slice(*np.searchsorted(self.places, [start, end]))].tolist()


def _words(text: str) -> list[bytes]:
    return _WORD_REGEX.findall(text.encode().lower())


def _count_document_frequencies(
    documents: DataFrame, vocabulary: list[bytes]
) -> np.ndarray:
    def get_distinct_codes(texts: pa.Array) -> pa.Array:
        encoded = _EncodedTexts(texts, vocabulary)
        codes, counts = deduplicate_segments(
            encoded.codes, np.bincount(encoded.owners, None, len(texts))
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(counts).astype(np.int32), codes
        )

    doc_codes = documents.select(
        apply_in_slices(
            lambda: get_distinct_codes, text_or_empty(), "array<int>"
        ).alias("codes")
    )
    frequencies = np.zeros(len(vocabulary), np.int64)
    for code, count in (
        doc_codes.select(explode("codes")).groupBy("col").count().collect()
    ):
        frequencies[code] = count
    return frequencies


def _scan(
    texts: pa.Array,
    vocabulary: list[bytes],
    templates: list[_IndexedTemplate],
    slack: int,
) -> pa.Array:
    encoded = _EncodedTexts(texts, vocabulary)
    matches: list[list[tuple]] = [[] for _ in range(len(texts))]
    for template_idx, indexed in enumerate(templates):
        for position, length, score in _match_template(encoded, indexed, slack):
            text_idx, start = divmod(position, _TEXT_STRIDE)
            matches[text_idx].append(
                (start, template_idx, indexed.template.label, start + length, score)
            )
    licenses = pa.array(list(map(sorted, matches)), pa.list_(_MATCH_TYPE))
    return pa.StructArray.from_arrays(
        [pa.array(encoded.n_words), licenses], ["n_words", "licenses"]
    )


def _match_template(
    texts: _EncodedTexts, indexed: _IndexedTemplate, slack: int
) -> Iterator[tuple[int, int, float]]:
    """Yield the position, length and score of each match of a template."""
    phrases = indexed.phrases
    n_words = len(indexed.codes)
    postings = _intersect_by_proximity(
        [texts.implied_starts(phrase) for phrase in phrases], slack
    )
    postings = _intersect_by_proximity(
        list(map(texts.verified, phrases, postings)), slack
    )
    last_starts = postings[-1][np.searchsorted(postings[-1], postings[0] - slack)]
    for start, last_start in zip(postings[0].tolist(), last_starts.tolist()):
        if len(phrases[0].codes) == n_words:
            yield start, n_words, 1.0
            continue
        context = texts.between(start - slack, start + n_words + slack)
        blocks = SequenceMatcher(
            None, indexed.codes, context, autojunk=False
        ).get_matching_blocks()
        score = sum(block.size for block in blocks) / n_words
        if score >= indexed.template.min_score:
            first_phrase_pos = start + phrases[0].offset
            last_phrase_pos = (last_start if phrases[1:] else start) + phrases[
                -1
            ].offset
            yield first_phrase_pos, last_phrase_pos + len(
                phrases[-1].codes
            ) - first_phrase_pos, score


def _intersect_by_proximity(postings: list[np.ndarray], slack: int) -> list[np.ndarray]:
    """Intersect posting lists, allowing positions up to ``slack`` from those in the first list."""
    first_starts, *other_postings = postings
    for starts in other_postings:
        first_starts = _filter_nearby_positions(first_starts, starts, slack)
    return [
        first_starts,
        *(
            _filter_nearby_positions(starts, first_starts, slack)
            for starts in other_postings
        ),
    ]


def _filter_nearby_positions(
    positions: np.ndarray, targets: np.ndarray, slack: int
) -> np.ndarray:
    lo, hi = (
        np.searchsorted(targets, positions + delta) for delta in (-slack, slack + 1)
    )
    return positions[lo < hi]
