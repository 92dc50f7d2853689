"""Verify candidate text pairs by exact Jaccard similarity, in batches of bounded size."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, greatest, least, lit
from pyspark.sql.pandas.types import from_arrow_schema

from basketweave.llm.prefixes import SimilarityConfig
from basketweave.plans.joins import lookup_join
from basketweave.plans.limits import estimate_partitions
from basketweave.plans.measured import MeasuredFrame, checkpoint_and_measure

# Maximum pairs per batch. Batches of long texts get fewer pairs, based on the shingle budget.
_BATCH_PAIRS = 256
_BATCH_SHINGLES = 1 << 19
_BYTES_PER_SHINGLE = 8
_LINK_SCHEMA = pa.schema({"node": "int64", "partner": "int64", "jaccard": "float64"})


def assign_batches(pairs: DataFrame) -> MeasuredFrame:
    """Assign a ``batch`` id to each ``node, partner, size`` pair.

    Pairs with the same partner tend to share a batch.
    """
    capacity = expr(f"shiftright({_BATCH_SHINGLES}, int(log2(size)))")
    batched = (
        pairs.withColumn(
            "per_batch", greatest(least(capacity, lit(_BATCH_PAIRS)), lit(1))
        )
        .sortWithinPartitions("per_batch", "partner")
        .selectExpr(
            "xxhash64(per_batch, monotonically_increasing_id() div per_batch) AS batch",
            "node",
            "partner",
            "size",
        )
    )
    return checkpoint_and_measure(batched, n_shingles="coalesce(sum(size), 0)")


def verified_links(
    batched: MeasuredFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the similarity threshold as ``node, partner, jaccard``.

    Each ``node, text`` row of ``texts`` is shuffled once to every batch that needs it, along with
    its ``partners`` in that batch.
    """
    batch_nodes = (
        batched.frame.selectExpr(
            "batch", "stack(2, partner, node, node, NULL) AS (node, to)"
        )
        .groupBy("batch", "node")
        .agg(collect_list("to").alias("partners"))
    )
    n_bytes = 2 * _BYTES_PER_SHINGLE * batched.metrics["n_shingles"]
    return (
        lookup_join(texts.select("node", "text"), batch_nodes, ["node"])
        .repartition(estimate_partitions(texts.sparkSession, n_bytes), "batch")
        .groupBy("batch")
        .applyInArrow(
            lambda batch: _verify_batch(batch, similarity),
            from_arrow_schema(_LINK_SCHEMA),
        )
    )


def _verify_batch(batch: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    nodes = batch["node"].to_pylist()
    texts = dict(zip(nodes, batch["text"].cast(pa.large_binary()).to_pylist()))
    numerator, denominator = similarity.ratio.as_integer_ratio()

    def get_shingles(node: int) -> set[tuple[bytes, ...]]:
        words = texts[node].lower().split()
        return set(
            zip(
                *(words[offset:] for offset in range(min(similarity.width, len(words))))
            )
        )

    links = []
    for node, partners in zip(nodes, batch["partners"].to_pylist()):
        node_shingles = get_shingles(node) if partners else set()
        for partner, partner_shingles in zip(partners, map(get_shingles, partners)):
            n_shared = len(node_shingles & partner_shingles)
            n_union = len(node_shingles) + len(partner_shingles) - n_shared
            if denominator * n_shared >= numerator * n_union:
                links.append(
                    {"node": node, "partner": partner, "jaccard": n_shared / n_union}
                )
    return pa.Table.from_pylist(links, _LINK_SCHEMA)
