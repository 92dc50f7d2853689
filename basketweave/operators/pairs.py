"""Compute item pair statistics: co-occurrence, affinity, related items and similarity."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from basketweave.operators.combinations import combinations
from basketweave.operators.search import count_combinations
from basketweave.operators.vocabulary import EncodedBaskets, Vocabulary
from basketweave.plans.joins import lookup_join
from basketweave.plans.ranking import top_n_per_group

JACCARD_EXPR = "support / (item_support + other_support - support)"
SORTED_PAIR_EXPRS = ("least(item, other) AS item_a", "greatest(item, other) AS item_b")


def count_encoded_pairs(baskets: EncodedBaskets, condition: str = "true") -> DataFrame:
    """Count the support of each co-occurring pair of codes, ``item_1`` (the rarer) and ``item_2``.

    ``condition`` is a SQL predicate on the two codes that filters pairs before aggregation.
    """
    baskets = baskets.without_copies
    return (
        combinations(baskets.frame, 2, baskets.widest)
        .where(condition)
        .groupBy("item_1", "item_2")
        .agg(*baskets.vocabulary.tally.aggregates())
    )


def decode_pairs(pairs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``item, item_support`` for ``item_1``, and ``other, other_support`` for ``item_2``."""
    for code_column, item_column in (("item_1", "item"), ("item_2", "other")):
        columns = (
            f"code AS {code_column}",
            f"item AS {item_column}",
            f"support AS {item_column}_support",
        )
        pairs = lookup_join(pairs, vocabulary.table.select(*columns), [code_column])
    return pairs


def find_frequent_encoded_pairs(baskets: EncodedBaskets) -> DataFrame:
    """Return pairs as in :func:`count_encoded_pairs`, filtered by the vocabulary's threshold."""
    pairs = count_combinations(baskets, 2)
    return pairs.selectExpr(
        "codes[0] AS item_1", "codes[1] AS item_2", "* EXCEPT (codes)"
    )


def find_frequent_pairs(baskets: EncodedBaskets) -> DataFrame:
    """Return the pairs that meet the vocabulary's threshold, decoded by :func:`decode_pairs`."""
    return decode_pairs(find_frequent_encoded_pairs(baskets), baskets.vocabulary)


def find_related_items(baskets: EncodedBaskets, count: int) -> DataFrame:
    """Return each item's top ``count`` co-occurring items, with ``support, rank, confidence``."""
    directed_pairs = find_frequent_pairs(baskets).selectExpr(
        "stack(2, item, other, item_support, other, item, other_support) AS (item, other, held)",
        "support",
    )
    top_pairs = top_n_per_group(
        directed_pairs, count, [desc("support"), "other"], by=["item"]
    )
    return top_pairs.selectExpr(
        "item", "other", "support", "rank", "support / held AS confidence"
    )


def pair_affinity(baskets: EncodedBaskets) -> DataFrame:
    """Compute lift, Jaccard and phi for all pairs of frequent items, even if they never co-occur.

    The output is quadratic in the vocabulary size. A relative threshold bounds that size by the
    mean basket size divided by the threshold, regardless of the number of baskets.
    """
    vocabulary = baskets.vocabulary
    zero_filled_pairs = vocabulary.table.frame.where("code > 1").selectExpr(
        "code AS item_1", "explode(sequence(1, code - 1)) AS item_2", "0L AS support"
    )
    pairs = (
        count_encoded_pairs(baskets)
        .select(*zero_filled_pairs.columns)
        .unionByName(zero_filled_pairs)
        .groupBy("item_1", "item_2")
        .agg(expr("sum(support) AS support"))
    )
    n = vocabulary.n_baskets
    # Use decimals: the two products can overflow 64 bits, and may be too close for floating point.
    phi_numerator = (
        f"{n}BD * support - CAST(item_support AS DECIMAL(18)) * other_support"
    )
    marginal_product = f"double(item_support) * other_support * ({n} - item_support) * ({n} - other_support)"
    return decode_pairs(pairs, vocabulary).selectExpr(
        *SORTED_PAIR_EXPRS,
        "support",
        f"{n}D * support / (double(item_support) * other_support) AS lift",
        f"{JACCARD_EXPR} AS jaccard",
        f"try_divide(double({phi_numerator}), sqrt({marginal_product})) AS phi",
    )


def find_similar_pairs(baskets: EncodedBaskets, min_similarity: float) -> DataFrame:
    """Return all pairs with a Jaccard ``similarity`` of at least ``min_similarity``.

    A pair can qualify only if its item supports are within a factor of ``1 / min_similarity``.
    Most pairs in long-tailed data combine a rare item with a frequent one, and are pruned before
    aggregation. The result includes the columns of :func:`decode_pairs`.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, not {min_similarity}"
        )
    vocabulary = baskets.vocabulary
    # Bucket supports by bit length (log2), so at most 63 rows are collected to the driver.
    support_buckets = vocabulary.table.frame.groupBy(expr("length(bin(support))")).agg(
        F.min("code")
    )
    min_code_by_bucket = dict(support_buckets.collect())
    max_bucket_gap = math.ceil(math.log2(1 / min_similarity))
    when_clauses = [
        f"WHEN item_1 >= {min_code} "
        f"THEN {min(code for other_bucket, code in min_code_by_bucket.items() if other_bucket <= bucket + max_bucket_gap)}"
        for bucket, min_code in sorted(min_code_by_bucket.items())
    ]
    candidate_filter = (
        f"item_2 >= CASE {' '.join(when_clauses)} END" if when_clauses else "false"
    )
    pairs = decode_pairs(count_encoded_pairs(baskets, candidate_filter), vocabulary)
    scored_pairs = pairs.withColumn("similarity", expr(JACCARD_EXPR))
    return scored_pairs.where(col("similarity") >= min_similarity)
