"""Item embeddings from co-occurrence, with exact nearest neighbour search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from basketweave.operators.pairs import count_encoded_pairs, decode_pairs
from basketweave.operators.vocabulary import EncodedBaskets
from basketweave.plans.measured import checkpoint_and_measure
from basketweave.plans.ranking import top_n_per_group

# Context items are hashed into this many columns per dimension to bound the PCA input size.
_COLUMNS_PER_DIMENSION = 2
# Approximate number of vectors per block. Each task compares two blocks.
_BLOCK_VECTORS = 2048


def item_vectors(baskets: EncodedBaskets, n_dimensions: int = 64) -> DataFrame:
    """Compute an embedding ``vector`` for each frequent ``item`` from its co-occurrences.

    Builds a positive pointwise mutual information (PPMI) matrix, compresses its columns with signed
    feature hashing, and reduces it with PCA (after Levy and Goldberg, 2014). Items with similar
    contexts get similar vectors.
    """
    vocabulary = baskets.vocabulary
    n_columns = _COLUMNS_PER_DIMENSION * n_dimensions
    pairs = decode_pairs(count_encoded_pairs(baskets), vocabulary).selectExpr(
        "stack(2, item, item_2, other, item_1) AS (item, context)",
        "support",
        "double(item_support) * other_support AS product",
    )
    self_pairs = vocabulary.table.frame.selectExpr(
        "item", "code AS context", "support", "double(support) * support AS product"
    )
    ppmi_sql = f"ln(greatest((support + 1) / (product / {max(vocabulary.n_baskets, 1)} + 1), 1))"
    ppmi_entries = pairs.unionByName(self_pairs).selectExpr(
        "item",
        f"context % {n_columns} AS index",
        f"{ppmi_sql} * if(hash(context) < 0, -1, 1) AS value",
    )
    zero_entries = vocabulary.table.frame.selectExpr(
        "item", f"explode(sequence(0, {n_columns - 1})) AS index", "0D AS value"
    )
    hashed_vectors = checkpoint_and_measure(
        ppmi_entries.unionByName(zero_entries)
        .groupBy("item", "index")
        .agg(expr("sum(value) AS value"))
        .groupBy("item")
        .agg(expr("sort_array(collect_list(struct(index, value))).value AS vector"))
    )
    if hashed_vectors.rows < 2:
        return hashed_vectors.frame.withColumn(
            "vector", F.slice("vector", 1, n_dimensions)
        )
    profiles = hashed_vectors.frame.select(
        "item", array_to_vector("vector").alias("profile")
    )
    model = PCA(k=n_dimensions, inputCol="profile", outputCol="reduced").fit(profiles)
    return model.transform(profiles).select(
        "item", vector_to_array("reduced").alias("vector")
    )


def find_nearest_items(
    vectors: DataFrame, count: int, block_size: int = _BLOCK_VECTORS
) -> DataFrame:
    """Find each item's ``count`` nearest neighbours by cosine similarity.

    Returns ``item, rank, other, similarity``. Each task multiplies two blocks of vectors and emits
    only the top candidates per item, so all pairs are compared without materializing them as rows.
    """
    table = checkpoint_and_measure(vectors)
    n_blocks = max(1, -(-table.rows // block_size))

    def find_block_neighbours(block: pa.Table) -> pa.Table:
        block = block.sort_by("item")
        matrix = np.array(block["vector"].to_pylist())
        matrix = matrix / np.maximum(
            np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300
        )
        is_query = block["asks"].to_numpy()
        # Round so that identical vectors tie exactly and ties are broken by item name.
        similarities = np.clip(
            np.rint(matrix[is_query] @ matrix[~is_query].T * 1e12) / 1e12, -1, 1
        )
        top_indices = np.argsort(-similarities, axis=1, kind="stable")[:, : count + 1]
        return pa.table(
            {
                "item": block["item"].take(
                    np.repeat(np.flatnonzero(is_query), top_indices.shape[1])
                ),
                "other": block["item"].take(
                    np.flatnonzero(~is_query)[top_indices].ravel()
                ),
                "similarity": np.take_along_axis(
                    similarities, top_indices, axis=1
                ).ravel(),
            }
        )

    block_pairs_sql = "stack(2, own, met, true, met, own, false) AS (row, col, asks)"
    candidates = (
        table.frame.selectExpr("*", f"pmod(hash(item), {n_blocks}) AS own")
        .selectExpr("*", f"explode(sequence(0, {n_blocks - 1})) AS met")
        .selectExpr("item", "vector", block_pairs_sql)
        .groupBy("row", "col")
        .applyInArrow(
            find_block_neighbours, "item string, other string, similarity double"
        )
        .where("item != other")
    )
    neighbours = top_n_per_group(
        candidates, count, [desc("similarity"), "other"], by=["item"]
    )
    return neighbours.select("item", "rank", "other", "similarity")
