"""Exact deduplication in three stages: match on length, then prefix hash, then SHA-256.

The first two stages use only two numbers per row. The full text is hashed only for rows that match
in both, and no text is shuffled to find them. Uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    octet_length,
    substring,
    when,
    xxhash64,
)

from basketweave.llm.columns import pack_rows, text_digest, text_or_empty, unpack_rows
from basketweave.llm.sieve import mark_candidate_rows
from basketweave.plans.joins import lookup_join, shuffle_lookup_join
from basketweave.plans.measured import checkpoint_and_measure
from basketweave.plans.ranking import top_n_per_group

PREFIX_CHARACTERS = 256


def mark_copies(
    documents: DataFrame, prefix_characters: int = PREFIX_CHARACTERS
) -> DataFrame:
    """Flag exact duplicates, dropping ``text`` and adding ``keep_id, group_size, kept`` to each row.

    Rows are grouped by identical text, with null treated as empty. ``keep_id`` is the group's
    largest ``doc_id``, or null if all its ids are null, and ``group_size`` is its row count.
    ``kept`` is true if the row's id matches ``keep_id``, so rows with the same id and text get the
    same flag. Long texts are compared in full. Other columns pass through unchanged unless they
    share a name with an added column. Empty input produces empty output.
    """
    hashed = _with_digests(documents, prefix_characters)
    rows = checkpoint_and_measure(
        hashed.withColumn("row", col("row").dropFields("text"))
    )
    candidates = rows.where("digest IS NOT NULL")
    groups = candidates.frame.groupBy("digest").agg(
        expr("max(row.doc_id) AS keep_id"), expr("count(*) AS group_size")
    )
    unique_rows = rows.frame.where("digest IS NULL").selectExpr(
        "*", "row.doc_id AS keep_id", "1L AS group_size"
    )
    return unpack_rows(
        unique_rows.unionByName(shuffle_lookup_join(candidates, groups, ["digest"])),
        keep_id=col("keep_id"),
        group_size=col("group_size"),
        kept=expr("row.doc_id <=> keep_id"),
    )


def drop_copies(
    documents: DataFrame, prefix_characters: int = PREFIX_CHARACTERS
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ``doc_id`` unchanged.

    Null ids sort last, and ties are broken arbitrarily. Each task emits only its top row per group,
    so a very large group of duplicates costs no more than a small one.
    """
    hashed = _with_digests(documents, prefix_characters)
    order_by = [desc_nulls_last("row.doc_id")]
    deduplicated = top_n_per_group(
        hashed.where("digest IS NOT NULL"), 1, order_by, ["digest"]
    ).drop("rank")
    return unpack_rows(hashed.where("digest IS NULL").unionByName(deduplicated))


def _with_digests(documents: DataFrame, prefix_characters: int) -> DataFrame:
    """Return packed rows with a text ``digest``, which is null for rows known to be unique."""
    text = text_or_empty()
    keyed = pack_rows(
        documents,
        length=octet_length(text),
        prefix=xxhash64(substring(text, 1, prefix_characters)),
    )
    keys = checkpoint_and_measure(keyed.select("length", "prefix"))
    same_length = lookup_join(
        keys, _find_duplicate_keys(keys.frame, "length"), ["length"], "left_semi"
    )
    same_prefix = _find_duplicate_keys(same_length, "length", "prefix")
    flagged = mark_candidate_rows(keyed, same_prefix, xxhash64("length", "prefix"))
    digest = when(col("survives"), text_digest(text_or_empty("row.text")))
    return flagged.select("row", digest.alias("digest"))


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count().where("count > 1").drop("count")
