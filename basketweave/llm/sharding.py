"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child draws an exponential arrival time from a hash of the row's key, with a
rate equal to its weight, and the earliest is selected. Draws are independent, so changing weights
only moves rows into or out of the affected subtrees (Weil et al., *CRUSH*, 2006).

A vacant shard is reserved in the layout but receives no rows. A subtree with vacant shards is
delayed by the time between its earliest shard and its earliest active shard. Because the
exponential distribution is memoryless, assignment probabilities stay exactly proportional to the
weights, and activating a shard only moves rows to that shard.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from basketweave.llm.columns import let, pack_rows, unpack_rows
from basketweave.plans.ranking import rank_rows

_LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. Its weight counts towards its rack and region, even when vacant."""

    region: str
    rack: str
    number: int
    weight: float = 1.0
    vacant: bool = False


def build_uniform_layout(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build equal-weight shards numbered from 0, padding the last region with vacant shards."""
    if min(n_shards, shards_per_rack, racks_per_region) < 1:
        raise ValueError("the numbers of shards and racks must be positive")
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            f"region-{n // shards_per_region}",
            f"rack-{n // shards_per_rack}",
            n,
            vacant=n >= n_shards,
        )
        for n in range(shards_per_region * math.ceil(n_shards / shards_per_region))
    ]


def shard_for_key(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard number for a key. Null keys are hashed like any other value."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must be unique")
    if not all(0 < shard.weight < math.inf for shard in layout):
        raise ValueError("weights must be positive; make a shard vacant to drain it")
    if all(shard.vacant for shard in layout):
        raise ValueError("at least one shard must be in service")

    def traverse_tree(seed: Column) -> Column:
        subtree = from_json(lit(json.dumps(_build_tree_nodes(layout))), _nodes_type())
        for depth in range(len(_LEVELS)):
            subtree = let(
                subtree,
                lambda nodes: nodes[_select_earliest_node(seed, nodes, depth)["place"]][
                    "below"
                ],
            )
        return subtree

    return let(xxhash64(key.cast("string")), traverse_tree)


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based, pseudo-random position within its shard.

    Every row is preserved. Rows with equal keys, including nulls, share a shard and get consecutive
    slots in arbitrary order. Ranking is range-partitioned, so no task has to hold an entire shard
    or hot key. Non-key columns do not affect the assignment and pass through, except that existing
    ``shard`` and ``slot`` columns are replaced. Empty input produces empty output.
    """
    sharded = pack_rows(
        df,
        shard=shard_for_key(col(key), layout),
        order=xxhash64(col(key).cast("string")),
        tie=monotonically_increasing_id(),
    )
    ranked = rank_rows(sharded, ["order", "tie"], by=["shard"])
    return unpack_rows(ranked, shard=col("shard"), slot=col("rank") - 1)


def _select_earliest_node(seed: Column, nodes: Column, depth: int) -> Column:
    """Return the ``time`` and index (``place``) of the node with the earliest active shard."""

    def compute_arrival(node: Column, index: Column) -> Column:
        delay = when(node["vacancy"] == 0, 0.0).when(node["vacancy"] == 1, math.inf)
        if depth + 1 < len(_LEVELS):
            min_child_time = array_min(
                transform(node["below"], lambda child: _draw_exponential(seed, child))
            )
            delay = delay.otherwise(
                _select_earliest_node(seed, node["below"], depth + 1)["time"]
                - min_child_time
            )
        return struct(
            (_draw_exponential(seed, node) + delay).alias("time"), index.alias("place")
        )

    return array_min(transform(nodes, compute_arrival))


def _draw_exponential(seed: Column, node: Column) -> Column:
    uniform = (shiftrightunsigned(xxhash64(seed, node["path"]), 12) + 0.5) / 2.0**52
    return -log(uniform) / node["weight"]


def _build_tree_nodes(
    shards: Sequence[Shard], path: str = "", depth: int = 0
) -> list[dict] | int:
    """Build the tree recursively. ``below`` holds a node's children, or a leaf's shard number."""
    if depth == len(_LEVELS):
        return shards[0].number
    level_key = attrgetter(_LEVELS[depth])
    groups = (
        (name, list(group))
        for name, group in groupby(sorted(shards, key=level_key), level_key)
    )
    return [
        {
            "path": f"{path}/{name}",
            "weight": math.fsum(shard.weight for shard in group),
            "vacancy": sum(shard.vacant for shard in group) / len(group),
            "below": _build_tree_nodes(group, f"{path}/{name}", depth + 1),
        }
        for name, group in groups
    ]


def _nodes_type() -> str:
    schema = "int"
    for _ in _LEVELS:
        schema = f"array<struct<path: string, weight: double, vacancy: double, below: {schema}>>"
    return schema
