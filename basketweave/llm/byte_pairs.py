"""Byte-level BPE encoding (text to ids) and decoding (ids to bytes) with tiktoken.

The vocabulary comes from a local rank file. Both operations are row-wise maps with no shuffle.
Long texts are encoded in chunks that end on guaranteed match boundaries of the split pattern, so
chunking does not affect the token ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8

from basketweave.llm.batches import apply_in_slices
from basketweave.llm.columns import text_or_empty
from basketweave.llm.vocabularies import read_vocabulary

# Pre-tokenization regex for this family of byte-level vocabularies. Matches are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# No pre-token continues from non-whitespace into whitespace, or from alphanumeric into punctuation.
_SAFE_BOUNDARY = regex.compile(r"(?<=\S)(?=\s)|(?<=[A-Za-z0-9])(?=[!-/:-@\[-`{-~])")
# A whitespace run is a single pre-token, excluding its last character if non-whitespace follows.
# Very long runs overflow the stack of tiktoken's regex engine.
_LONG_WHITESPACE = regex.compile(r"((?<!\s)\s{4096,}(?!\S))")
_CHUNK_CHARACTERS = 1 << 15


class BytePairCodec:
    """BPE tokenizer loaded from a rank file with one base64 token and its id per line."""

    def __init__(self, spark: SparkSession, rank_file: str | Path):
        lines = map(str.split, read_vocabulary(rank_file).splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        self._ranks = spark.sparkContext.broadcast(ranks)

    def encode(
        self, documents: DataFrame, chunk_size: int = _CHUNK_CHARACTERS
    ) -> DataFrame:
        """Add an ``ids`` column with the token ids of the full ``text``.

        Null or empty text produces no ids, special tokens are encoded as ordinary text, and invalid
        UTF-8 is treated as U+FFFD. ``chunk_size`` is the approximate number of characters encoded
        at once and does not affect the ids. All rows and other columns are preserved, duplicate
        rows get the same ids, and empty input produces empty output.
        """
        if chunk_size < 1:
            raise ValueError("part_characters must be positive")
        ranks = self._ranks
        text = make_valid_utf8(text_or_empty())
        ids = apply_in_slices(
            lambda: _TaskCodec(ranks.value, chunk_size).encode, text, "array<int>"
        )
        return documents.withColumn("ids", ids)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add a ``decoded`` column with the raw bytes of ``ids``, which may end mid-character.

        A null array is treated as empty. An array containing a null or unknown id decodes to null.
        """
        ranks = self._ranks
        ids = coalesce(col("ids").cast("array<int>"), array().cast("array<int>"))
        decoded = apply_in_slices(lambda: _TaskCodec(ranks.value).decode, ids, "binary")
        return encoded_df.withColumn("decoded", decoded)


def split_at_safe_boundaries(text: str, chunk_size: int) -> Iterator[str]:
    """Split text into chunks ending at the first safe boundary after ``chunk_size`` characters."""
    start = 0
    while len(text) - start > chunk_size:
        boundary = _SAFE_BOUNDARY.search(text, start + chunk_size)
        if boundary is None:
            break
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _TaskCodec:
    """Per-task encoder and decoder."""

    def __init__(self, ranks: dict[bytes, int], chunk_size: int = _CHUNK_CHARACTERS):
        self._ranks = ranks
        self._part_characters = chunk_size
        self._splitting = self._encoding(SPLIT_PATTERN)

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.array(list(map(self._ids, texts.to_pylist())), pa.list_(pa.int32()))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = (
            id_lists.flatten().fill_null(-1).to_numpy(),
            id_lists.offsets.to_numpy(),
        )
        offsets = (offsets - offsets[0]).tolist()
        rows = (ids[start:end].tolist() for start, end in zip(offsets, offsets[1:]))
        return pa.array(list(map(self._bytes, rows)), pa.binary())

    def _ids(self, text: str) -> list[int]:
        ids: list[int] = []
        for chunk in split_at_safe_boundaries(text, self._part_characters):
            is_oversized = len(chunk) > 2 * _CHUNK_CHARACTERS
            for i, segment in enumerate(
                _LONG_WHITESPACE.split(chunk) if is_oversized else [chunk]
            ):
                ids += (self._whole if i % 2 else self._splitting).encode_ordinary(
                    segment
                )
        return ids

    def _bytes(self, ids: list[int]) -> bytes | None:
        try:
            return self._splitting.decode_bytes(ids)
        except (KeyError, OverflowError):
            return None

    @cached_property
    def _whole(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )
