"""Make sensitive itemsets infrequent by removing items from baskets, with no redundant removals.

The algorithm removes items first and then restores as many as it can. Every item of a frequent
sensitive itemset is initially marked ``missing`` from the baskets containing that itemset. Each
itemset has a support capacity (``room``) of one less than the minimum count. Each pass partitions
the baskets by ``lot`` and allocates each itemset's capacity to partitions in proportion to demand.
Each partition then restores all the items its quotas allow. A removal becomes permanent once
restoring that item alone would complete an itemset with no remaining capacity. Baskets only grow
and capacity only shrinks, so the removal remains necessary in later passes.

Only baskets with unresolved items enter the next pass. The first partition receives a quota for
each of its itemsets with remaining capacity, so every pass makes progress. A pass with a single
partition is always the last.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, col, expr, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from basketweave.operators import blocks, claims
from basketweave.operators.baskets import normalize_baskets
from basketweave.operators.containment import (
    SetIndex,
    encode_itemsets,
    compute_itemset_supports,
)
from basketweave.operators.threshold import Threshold
from basketweave.operators.vocabulary import EncodedBaskets, build_vocabulary
from basketweave.plans.joins import lookup_join, shuffle_lookup_join, union_all
from basketweave.plans.limits import TASK_BYTES
from basketweave.plans.measured import array_bytes, checkpoint, checkpoint_and_measure
from basketweave.plans.workspace import materialize_to_parquet

# Pickle these modules by value so the package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(blocks)
cloudpickle.register_pickle_by_value(claims)

_CLAIM_BYTES = array_bytes(3)


def find_exposed_itemsets(
    baskets: DataFrame, itemsets: DataFrame, min_count: int
) -> DataFrame:
    """Return ``items, support`` for the distinct itemsets found in at least ``min_count`` baskets.

    Itemsets containing an infrequent item cannot qualify and are pruned before counting.
    """
    baskets = baskets.select("items")
    distinct_itemsets = normalize_baskets(itemsets.select("items")).distinct()
    encoded = build_vocabulary(baskets, Threshold(min_count=min_count)).encode(
        distinct_itemsets, keep=["items"]
    )
    candidates = encoded.frame.where("size(codes) = size(items)").select("items")
    return compute_itemset_supports(baskets, candidates).where(
        f"support >= {min_count}"
    )


def hide_itemsets(
    baskets: DataFrame, itemsets: DataFrame, threshold: Threshold
) -> DataFrame:
    """Remove items from baskets until none of the given itemsets meets the threshold.

    Returns every basket with its remaining ``items`` and ``removed`` items, both sorted. Undoing any
    single removal would make an itemset frequent again, but the total number of removals is not
    guaranteed to be the minimum. Empty itemsets are ignored.
    """
    checkpointed = checkpoint_and_measure(
        normalize_baskets(baskets).withColumn("_row", monotonically_increasing_id())
    )
    min_count = threshold.count(checkpointed.rows)
    exposed = checkpoint_and_measure(
        find_exposed_itemsets(checkpointed.frame, itemsets, min_count),
        n_claims="sum(support)",
    )
    if not exposed.rows:
        return checkpointed.frame.selectExpr(
            "* EXCEPT (_row)", "slice(items, 1, 0) AS removed"
        )

    sensitive_itemsets = encode_itemsets(exposed.frame.select("items"))
    encoded = sensitive_itemsets.vocabulary.encode(
        checkpointed.frame.selectExpr("_row AS basket_id", "items")
    )
    index = SetIndex(sensitive_itemsets.frame.selectExpr("codes", "codes AS set"))
    removals = union_all(
        _iter_item_removals(encoded, index, min_count - 1, exposed.metrics["n_claims"])
    )
    removed_items = (
        lookup_join(
            removals,
            sensitive_itemsets.vocabulary.table.select("code", "item"),
            ["code"],
        )
        .groupBy(col("basket_id").alias("_row"))
        .agg(expr("sort_array(collect_list(item)) AS removed"))
    )
    return (
        shuffle_lookup_join(checkpointed.frame, removed_items, ["_row"], "left")
        .withColumn("removed", expr("coalesce(removed, array())"))
        .withColumn("items", array_except("items", "removed"))
        .drop("_row")
    )


def _iter_item_removals(
    encoded: EncodedBaskets, index: SetIndex, capacity: int, n_claims: int
) -> Iterator[DataFrame]:
    """Yield the ``basket_id, code`` rows removed in each pass.

    A claim is a basket's request to retain an itemset.

    Each pass is materialized to Parquet. A checkpoint would propagate Catalyst's size estimate,
    whose digit count multiplies with the joins in every pass until it exhausts driver memory.
    """
    n_codes = encoded.vocabulary.table.rows
    partition_bytes = TASK_BYTES.of(encoded.frame.sparkSession)

    def resolve_partition(baskets: pa.Table, itemsets: pa.Table) -> pa.Table:
        return claims.resolve_claims(baskets, itemsets, n_codes)

    pending = encoded.frame.where("size(codes) > 0").selectExpr("*", "codes AS missing")
    admitted_counts = index.sets.frame.selectExpr("set_id", "0L AS admitted")
    n_bytes = encoded.table.bytes + _CLAIM_BYTES * n_claims
    while n_bytes:
        n_partitions = 1 + n_bytes // partition_bytes
        partitioned = pending.selectExpr("*", "xxhash64(basket_id) AS turn")
        partitioned = partitioned.selectExpr(
            "*", f"int(pmod(turn, {n_partitions})) AS lot"
        )
        capacities = admitted_counts.groupBy("set_id").agg(
            expr(f"{capacity} - sum(admitted) AS room")
        )
        baskets, itemsets = (
            df.repartitionById(n_partitions, "lot").groupBy("lot")
            for df in (
                partitioned,
                checkpoint(
                    _allocate_quotas(partitioned, encoded.widest, index, capacities)
                ),
            )
        )
        resolved = baskets.cogroup(itemsets).applyInArrow(
            resolve_partition, from_arrow_schema(claims.OUTCOME_SCHEMA)
        )
        outcome = materialize_to_parquet(resolved, "hiding")
        yield outcome.selectExpr("basket_id", "explode(lost) AS code")

        admitted_counts = admitted_counts.unionByName(
            outcome.where("admitted > 0").select(*admitted_counts.columns)
        )
        unresolved = outcome.where("size(missing) > 0")
        pending = unresolved.selectExpr(
            "basket_id", "array_except(codes, lost) AS codes", "missing"
        )
        n_bytes = unresolved.selectExpr(
            f"sum({_CLAIM_BYTES} * n_claims + 8 * size(codes))"
        ).first()[0]


def _allocate_quotas(
    baskets: DataFrame, max_width: int, index: SetIndex, capacities: DataFrame
) -> DataFrame:
    """Split each itemset's remaining capacity into a ``quota`` per partition, based on demand."""

    def cumulative_quota_sql(demand_sql: str) -> str:
        return f"(least(room, total) * ({demand_sql}) + total - 1) div total"

    return (
        index.matches(baskets.select("lot", "codes", "missing"), max_width)
        .where("arrays_overlap(set, missing)")
        .groupBy("set_id", "lot")
        .agg(expr("count(*) AS demand"))
        .selectExpr(
            "*",
            "sum(demand) OVER (PARTITION BY set_id) AS total",
            "sum(demand) OVER (PARTITION BY set_id ORDER BY lot) AS so_far",
        )
        .join(capacities.hint("merge"), "set_id")
        .join(index.sets.frame.select("set_id", "set").hint("merge"), "set_id")
        .withColumn(
            "quota",
            expr(
                f"{cumulative_quota_sql('so_far')} - {cumulative_quota_sql('so_far - demand')}"
            ),
        )
        .selectExpr("lot AS lot", "set_id", "set", "room", "quota")
    )
