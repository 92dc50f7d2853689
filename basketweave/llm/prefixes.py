"""Adaptive prefix filtering: cost-based selection of each distinct text's rarest shingles.

Given a global shingle ordering, two sets that share ``overlap`` shingles share at least ``n`` among
their first ``size - overlap + n``. A longer prefix reads more postings but allows requiring more
matches, so each text uses the ``n`` with the lowest estimated cost (Wang, Li and Feng, *Can We Beat
the Prefix Filtering?*, 2012).

Shingles are ordered by corpus-wide frequency. Texts are hash-partitioned into blocks by content.
Each block shuffles its partial counts, as packed arrays, to buckets that sum them and return one
byte per shingle. Even a very common shingle adds only one entry per block to its bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from basketweave.llm import batches
from basketweave.llm.batches import (
    WordSpans,
    to_byte_buffer,
    counts_to_offsets,
    from_byte_buffer,
)
from basketweave.llm.columns import text_digest, text_or_empty
from basketweave.plans.limits import MEBIBYTE, parallelism, estimate_partitions
from basketweave.plans.workspace import materialize_to_parquet

# Frequency f is quantized to level ceil(LEVELS_PER_DOUBLING * log2(f)); 0 means unique to one text.
LEVELS_PER_DOUBLING = 4
SKETCH_WORDS = 8
# A block's intermediate arrays use many times more memory than its raw text.
_BLOCK_BYTES = 8 * MEBIBYTE
_PROFILE_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "digest": pa.binary(),
        "size": pa.int64(),
        "lone": pa.int64(),
        "needed": pa.int32(),
        "tokens": pa.list_(pa.int64()),
        "levels": pa.list_(pa.int16()),
        "sketch": pa.list_(pa.int64()),
        "text": pa.string(),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    The comparison is exact: 0.8 is treated as 4/5. ``most_matches`` caps the number of shared
    prefix shingles a text can require and never affects the results.
    """

    width: int = 5
    threshold: float | Fraction = 0.8
    most_matches: int = 8

    def __post_init__(self) -> None:
        if min(self.width, self.most_matches) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width and most_matches must be positive, and threshold in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a ratio of small integers."""
        return Fraction(self.threshold).limit_denominator()


def profile_texts(
    documents: DataFrame, n_bytes: int, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize one profile row per distinct text. ``n_bytes`` is the total input text size.

    Each row has a ``node`` id, the text's ``digest``, its shingle set ``size``, and ``lone``, the
    number of shingles unique to that text. These sort first in the global ordering. If the text
    can still reach the threshold, the row also has the prefix ``tokens`` that follow them, their
    frequency ``levels``, the number of matches ``needed``, a ``sketch`` with one parity bit per
    group of shared shingles, and the ``text``.
    """
    spark = documents.sparkSession
    n_blocks = max(parallelism(spark), n_bytes // _BLOCK_BYTES)
    n_partitions = estimate_partitions(spark, 2 * n_bytes)
    bucket_bits = max(1, (n_blocks - 1).bit_length())
    # Deduplicate within each batch before the shuffle, then globally in the post-shuffle sort.
    blocks = (
        documents.select(text_or_empty().alias("text"))
        .mapInArrow(_deduplicate_batches, "text string")
        .withColumn("digest", text_digest(col("text")))
        .withColumn("block", pmod(xxhash64("digest"), n_blocks).cast("int"))
        .repartitionById(n_partitions, "block")
        .dropDuplicates(["block", "digest"])
    )
    levels = (
        blocks.groupBy("block")
        .applyInArrow(
            lambda texts: _count_block(texts, similarity.width, bucket_bits),
            "asker int, bucket int, keys binary, counts binary",
        )
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_compute_bucket_levels, "asker int, bucket int, levels binary")
        .repartitionById(n_partitions, "asker")
    )
    profiles = (
        blocks.groupBy("block")
        .cogroup(levels.groupBy("asker"))
        .applyInArrow(
            lambda texts, bucket_levels: _profile_block(
                texts, bucket_levels, similarity
            ),
            from_arrow_schema(_PROFILE_SCHEMA),
        )
    )
    with batches.small_batches(spark):
        return materialize_to_parquet(profiles, "prefixes")


def choose_required_matches(
    list_lengths: np.ndarray, shortest: int, size: int, most: int
) -> int:
    """Return the match count, up to ``most``, that minimizes posting scan and verification cost.

    Requiring one match reads ``shortest`` posting lists, and each additional match adds one. A
    candidate must appear in one list per required match, which bounds the candidate count.
    Verifying a candidate reads both shingle sets.
    """
    n_postings = np.cumsum(list_lengths)[shortest - 1 : shortest - 1 + most]
    max_candidates = np.minimum.accumulate(
        n_postings / np.arange(1, len(n_postings) + 1)
    )
    return int(np.argmin(n_postings + 2 * size * np.floor(max_candidates))) + 1


def _deduplicate_batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        yield pa.record_batch({"text": batch["text"].unique()})


def _compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated, and the count per text."""
    word_spans = (
        WordSpans.of(pc.ascii_lower(texts[rows])) for rows in batches.iter_slices(texts)
    )
    hashes, sizes = zip(
        *(batches.deduplicate_segments(*spans.shingles(width)) for spans in word_spans)
    )
    return np.concatenate(hashes), np.concatenate(sizes)


def _count_block(block: pa.Table, width: int, bucket_bits: int) -> pa.Table:
    """Return a block's shingle counts, grouped by bucket.

    The top hash bits select the bucket and the next 32 form the key. Shingles that collide on both
    are counted together, which can only overestimate their frequency, equally for every text.
    """
    hashes, _ = _compute_shingle_sets(block["text"].combine_chunks(), width)
    tokens, counts = np.unique(hashes, return_counts=True)
    buckets, lengths = np.unique(tokens >> (64 - bucket_bits), return_counts=True)
    keys = (tokens >> (32 - bucket_bits)).astype(np.uint32)
    return pa.table(
        {
            "asker": pa.repeat(block["block"][0], len(buckets)),
            "bucket": buckets.astype(np.int32),
            "keys": _encode_binary(keys, counts_to_offsets(lengths)),
            "counts": _encode_binary(
                counts.astype(np.uint32), counts_to_offsets(lengths)
            ),
        }
    )


def _compute_bucket_levels(requests: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return each block's frequency levels in input key order."""
    keys, bounds = _decode_binary(requests["keys"], np.uint32)
    counts, _ = _decode_binary(requests["counts"], np.uint32)
    _, key_indices = np.unique(keys, return_inverse=True)
    levels = np.ceil(
        LEVELS_PER_DOUBLING * np.log2(np.bincount(key_indices, counts))
    ).astype(np.uint8)
    encoded_levels = _encode_binary(levels[key_indices], bounds)
    return requests.select(["asker", "bucket"]).append_column("levels", encoded_levels)


def _profile_block(
    block: pa.Table, bucket_levels: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    block = block.sort_by("digest")
    texts = block["text"].combine_chunks()
    hashes, sizes = _compute_shingle_sets(texts, similarity.width)
    token_levels, _ = _decode_binary(
        bucket_levels.sort_by("bucket")["levels"], np.uint8
    )
    levels = token_levels[np.unique(hashes, return_inverse=True)[1]]
    bounds = counts_to_offsets(sizes)
    singleton_counts = np.diff(counts_to_offsets(levels == 0)[bounds])
    numerator, denominator = similarity.ratio.as_integer_ratio()
    is_candidate = (sizes > 0) & (
        denominator * (sizes - singleton_counts) >= numerator * sizes
    )

    prefixes = [{}] * len(texts)
    for row in np.flatnonzero(is_candidate):
        segment = slice(bounds[row], bounds[row + 1])
        prefixes[row] = _build_prefix(hashes[segment], levels[segment], similarity)
    columns = {
        "node": (block["block"][0].as_py() << 32) + np.arange(len(texts)),
        "digest": block["digest"],
        "size": sizes,
        "lone": singleton_counts,
        "text": pc.if_else(is_candidate, texts, None),
    }
    for name in ("needed", "tokens", "levels", "sketch"):
        columns[name] = [prefix.get(name) for prefix in prefixes]
    return pa.table(columns, _PROFILE_SCHEMA)


def _build_prefix(
    hashes: np.ndarray, levels: np.ndarray, similarity: SimilarityConfig
) -> dict:
    """Build a text's prefix of shared shingles, rarest first, long enough for any candidate pair."""
    size = len(hashes)
    shared_indices = np.argsort(levels, kind="stable")[
        size - np.count_nonzero(levels) :
    ]
    min_overlap = math.ceil(similarity.ratio * size)
    min_prefix_length = len(shared_indices) - min_overlap + 1
    prefix = shared_indices[: min_prefix_length - 1 + similarity.most_matches]
    list_lengths = np.floor(2.0 ** (levels[prefix] / LEVELS_PER_DOUBLING)) - 1
    bit_indices = (hashes[shared_indices] % (64 * SKETCH_WORDS)).astype(np.intp)
    return {
        "needed": choose_required_matches(
            list_lengths,
            min_prefix_length,
            size,
            min(similarity.most_matches, min_overlap),
        ),
        "tokens": hashes[prefix].view(np.int64),
        "levels": levels[prefix].astype(np.int16),
        "sketch": np.packbits(
            np.bincount(bit_indices, None, 64 * SKETCH_WORDS) % 2
        ).view(np.int64),
    }


def _encode_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return from_byte_buffer(values.view(np.uint8), bounds * values.itemsize).cast(
        pa.binary()
    )


def _decode_binary(
    column: pa.ChunkedArray, kind: type
) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = to_byte_buffer(column.combine_chunks())
    return data.view(kind), bounds // np.dtype(kind).itemsize
