"""External merge sort of lines: local sorted runs, then k-way loser tree merges per key range.

Runs are split at sampled range boundaries and stored in small blocks. A merge task holds one block
per run in memory. Blocks arrive sorted by the last line of their preceding block, which is exactly
the order in which the merge reads them (Knuth, *The Art of Computer Programming*, 5.4.1 and 5.4.6).
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, broadcast, col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from basketweave.llm.batches import iter_slices
from basketweave.plans.limits import MEBIBYTE, estimate_partitions
from basketweave.plans.measured import MeasuredFrame, checkpoint_and_measure

_MAX_RANGES = 10_000
_SAMPLES_PER_RANGE = 20
_BLOCK_SCHEMA = pa.schema(
    {
        "range": "int32",
        "run": "int64",
        "before": "int64",
        "follows": "string",
        "is_last": "bool",
        "lines": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class MergeLimits:
    """Per-task memory limits. Merging more than ``fan_in`` runs takes multiple passes."""

    run_characters: int = 32 * MEBIBYTE
    block_characters: int = MEBIBYTE // 16
    fan_in: int = 512

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("fan_in must be at least 2")


def merge_sorted(lines: DataFrame, limits: MergeLimits = MergeLimits()) -> DataFrame:
    """Globally sort the string column ``line`` and return ``position, line``.

    Positions are zero-based. Null is treated as empty, and duplicate lines are kept.
    """
    checkpointed = checkpoint_and_measure(
        lines.selectExpr("make_valid_utf8(coalesce(line, '')) AS line")
    )
    n_tasks = estimate_partitions(lines.sparkSession, checkpointed.bytes)
    schema = from_arrow_schema(_BLOCK_SCHEMA)
    splitters = _sample_range_boundaries(checkpointed, min(n_tasks, _MAX_RANGES))
    n_sort_tasks = checkpointed.frame.rdd.getNumPartitions()
    sort_runs = partial(
        _sort_runs, n_tasks=n_sort_tasks, splitters=splitters, limits=limits
    )
    blocks = checkpoint_and_measure(
        checkpointed.frame.mapInArrow(sort_runs, schema), last_run="max(run)"
    )
    while blocks.metrics["last_run"]:
        ordered_blocks = (
            blocks.frame.withColumn("merged", expr(f"run div {limits.fan_in}"))
            .repartition(n_tasks, "range", "merged")
            .sortWithinPartitions(
                "range", "merged", asc_nulls_first("follows"), "run", "before"
            )
        )
        merged = ordered_blocks.mapInArrow(partial(_merge_runs, limits=limits), schema)
        blocks = checkpoint_and_measure(merged, last_run="max(run)")

    # One row per range is small enough for a single-partition window and a broadcast join.
    sizes = blocks.frame.groupBy("range").agg(expr("sum(size(lines)) AS size"))
    range_offset = F.sum("size").over(Window.orderBy("range")) - col("size")
    return (
        blocks.frame.join(
            broadcast(sizes.select("range", range_offset.alias("earlier"))), "range"
        )
        .repartitionByRange(n_tasks, "range", "before")
        .sortWithinPartitions("range", "before")
        .selectExpr("earlier + before AS first", "posexplode(lines) AS (place, line)")
        .selectExpr("first + place AS position", "line")
    )


def loser_tree_merge(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Merge sorted runs with one comparison per tree level. Earlier runs win ties.

    Node ``n`` compares the winners of nodes ``2n`` and ``2n + 1`` and stores the loser, so a new
    line is only compared along the path from its leaf to the root.
    """

    def read_next(run: int) -> tuple[bool, str, int]:
        line = next(runs[run], None)
        return line is None, line or "", run

    if not runs:
        return
    losers = [None] * len(runs)
    winners = losers + [read_next(run) for run in range(len(runs))]
    for node in reversed(range(1, len(runs))):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    is_exhausted, line, run = winners[1]
    while not is_exhausted:
        yield line
        winner, node = read_next(run), len(runs) + run
        while node := node // 2:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
        is_exhausted, line, run = winner


def _sample_range_boundaries(lines: MeasuredFrame, n_ranges: int) -> list[str]:
    """Sample evenly spaced range boundaries, using whole lines to avoid skew from a hot prefix."""
    fraction = min(1.0, n_ranges * _SAMPLES_PER_RANGE / max(lines.rows, 1))
    sample = sorted(line for (line,) in lines.frame.sample(fraction, seed=1).collect())
    step = max(1, math.ceil(len(sample) / n_ranges))
    return sample[step::step]


def _sort_runs(
    batches: Iterable[pa.RecordBatch],
    n_tasks: int,
    splitters: list[str],
    limits: MergeLimits,
) -> Iterator[pa.RecordBatch]:
    lines = (line for batch in batches for line in batch["line"].to_pylist())
    partition_id = TaskContext.get().partitionId()
    for run_index, (run, _) in enumerate(_chunk_lines(lines, limits.run_characters)):
        run.sort()
        ranges = groupby(run, partial(bisect_right, splitters))
        run_id = run_index * n_tasks + partition_id
        blocks = (
            _iter_blocks(group, key_range, run_id, limits)
            for key_range, group in ranges
        )
        yield pa.RecordBatch.from_pylist(
            list(chain.from_iterable(blocks)), _BLOCK_SCHEMA
        )


def _merge_runs(
    batches: Iterable[pa.RecordBatch], limits: MergeLimits
) -> Iterator[pa.RecordBatch]:
    input_blocks = (
        block
        for batch in batches
        for row_slice in iter_slices(batch["lines"], 1024)
        for block in batch[row_slice].to_pylist()
    )
    for (key_range, merged_run_id), blocks in groupby(
        input_blocks, itemgetter("range", "merged")
    ):
        head_blocks, remaining_blocks = [], iter(())
        for block in blocks:
            if block["follows"] is not None:
                remaining_blocks = chain([block], blocks)
                break
            head_blocks.append(block)
        lines = loser_tree_merge(
            [_read_run(head, remaining_blocks) for head in head_blocks]
        )
        for block in _iter_blocks(lines, key_range, merged_run_id, limits):
            yield pa.RecordBatch.from_pylist([block], _BLOCK_SCHEMA)


def _read_run(block: dict, remaining_blocks: Iterator[dict]) -> Iterator[str]:
    yield from block["lines"]
    while not block["is_last"]:
        block = next(remaining_blocks)
        yield from block["lines"]


def _iter_blocks(
    lines: Iterable[str], key_range: int, run_id: int, limits: MergeLimits
) -> Iterator[dict]:
    metadata = {"range": key_range, "run": run_id, "before": 0, "follows": None}
    for chunk, is_last in _chunk_lines(lines, limits.block_characters):
        yield {**metadata, "is_last": is_last, "lines": chunk}
        metadata |= {"before": metadata["before"] + len(chunk), "follows": chunk[-1]}


def _chunk_lines(
    lines: Iterable[str], chunk_size: int
) -> Iterator[tuple[list[str], bool]]:
    """Group lines into chunks of about ``chunk_size`` characters, yielding ``(chunk, is_last)``."""
    chunk, size = [], 0
    for line in lines:
        if chunk and size >= chunk_size:
            yield chunk, False
            chunk, size = [], 0
        chunk.append(line)
        size += len(line) + 1
    if chunk:
        yield chunk, True
