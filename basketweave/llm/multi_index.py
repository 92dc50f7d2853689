"""Approximate nearest neighbours on an inverted multi-index (Babenko and Lempitsky, 2012).

Each vector is assigned to the cell defined by the nearest centroids of its two halves. Cells are
concatenated and split into equal-sized shards, so a skewed cell spans several shards. A query
probes cells in order of summed distance until it has enough candidates, is routed to the shards
holding them, and reranks them by exact distance. The candidate count is calibrated against a
brute-force search.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    expr,
    greatest,
    monotonically_increasing_id,
    size,
)

from basketweave.llm.batches import counts_to_offsets, apply_in_slices, iter_slices
from basketweave.llm.quantizer import ProductQuantizer, squared_distances
from basketweave.plans.joins import lookup_join
from basketweave.plans.limits import TASK_BYTES, parallelism, estimate_partitions
from basketweave.plans.measured import MeasuredFrame, checkpoint, checkpoint_and_measure
from basketweave.plans.ranking import top_n_per_group
from basketweave.sources.tables import create_small_dataframe

# Cap the codebook size, since the grid and its cell sizes are sent to every task.
_MAX_CENTROIDS = 512
_ENTRIES_PER_CELL = 8
# A cell is skewed if its size exceeds this multiple of the mean cell size.
_CELL_SKEW_FACTOR = 16
_QUERIES_PER_TASK = 1024
_VALUES_PER_BATCH = 1 << 17
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, distance double"
_PROBES_TYPE = pa.list_(pa.struct({"shard": pa.int64(), "cells": pa.list_(pa.int32())}))


@dataclass(frozen=True)
class MultiIndex:
    """Checkpointed ``vec_id, vector, cell`` entries with their quantizer and per-cell counts."""

    entries: MeasuredFrame
    grid: ProductQuantizer
    cell_sizes: np.ndarray

    @classmethod
    def build(cls, vectors: DataFrame, sample_rows: int = 32_768) -> MultiIndex:
        """Index ``vec_id, embedding`` rows, training the codebooks on about ``sample_rows`` rows.

        Rows are dropped if the id is null, or if the vector is null, all zeros, has a null or
        non-finite component, or does not have the most common dimension. Duplicate rows are
        indexed separately, and other columns are ignored.
        """
        valid_vectors = checkpoint(_filter_valid_vectors(vectors))
        length_counts = valid_vectors.groupBy(size("vector").alias("length")).count()
        length, n_rows = length_counts.orderBy(desc("count"), "length").first() or (
            1,
            0,
        )
        valid_vectors = valid_vectors.where(size("vector") == length)
        sample = _to_matrix(
            _collect_sample(valid_vectors, sample_rows, n_rows)["vector"], length
        )
        n_centroids = min(math.isqrt(n_rows // _ENTRIES_PER_CELL) + 1, _MAX_CENTROIDS)
        grid = ProductQuantizer.fit(
            sample if len(sample) else np.zeros((1, length)), n_centroids
        )

        def assign_cells(batch: pa.Array) -> pa.Array:
            return pa.array(grid.cells_of(_to_matrix(batch, length)), pa.int32())

        cell = apply_in_slices(
            lambda: assign_cells, col("vector"), "int", _VALUES_PER_BATCH
        )
        entries = checkpoint_and_measure(valid_vectors.withColumn("cell", cell))
        return cls(entries, grid, _count_cell_entries(entries.frame, grid))

    @property
    def length(self) -> int:
        """The dimension of the indexed vectors."""
        return self.grid.first.shape[1] + self.grid.second.shape[1]

    def for_nearest(self, k: int) -> MultiIndex:
        """Return an index with excess duplicate vectors pruned and the same top-``k`` results.

        Identical vectors tie on distance, so only their ``k + 1`` smallest ids can reach the top
        ``k``. Pruning skewed cells once avoids repeating that work for every query.
        """
        is_skewed = self.cell_sizes > max(
            _CELL_SKEW_FACTOR * self.cell_sizes.mean(), k + 1
        )
        if not is_skewed.any():
            return self
        rows = self.entries.frame
        cell_table = pa.table({"cell": np.flatnonzero(is_skewed).astype(np.int32)})
        skewed_cells = broadcast(rows.sparkSession.createDataFrame(cell_table))
        id_rank = dense_rank().over(
            Window.partitionBy("cell", "vector").orderBy("vec_id")
        )
        ranked = rows.join(skewed_cells, "cell").withColumn("place", id_rank)
        top_entries = checkpoint(ranked.where(f"place <= {k + 1}").drop("place"))
        entries = rows.join(skewed_cells, "cell", "left_anti").unionByName(top_entries)
        sizes = np.where(
            is_skewed, _count_cell_entries(top_entries, self.grid), self.cell_sizes
        )
        measured = replace(self.entries, frame=entries, rows=int(sizes.sum()))
        return MultiIndex(measured, self.grid, sizes)

    def entries_for_recall(self, k: int, recall: float, trials: int = 200) -> int:
        """Estimate how many entries a search must rerank to reach the target recall at ``k``.

        Samples about ``trials`` indexed vectors, finds their exact neighbours in one brute-force
        pass, and measures how far into the probe order those neighbours appear.
        """
        sample = _collect_sample(self.entries.frame, trials, self.entries.rows)
        ids = sample["vec_id"].to_numpy()
        vectors = _to_matrix(sample["vector"], self.length)
        candidates = self.entries.frame.mapInArrow(
            partial(_brute_force_search, ids=ids, vectors=vectors, k=k),
            "trial long, vec_id long, cell int, distance double",
        )
        ground_truth = top_n_per_group(
            candidates, k, ["distance", "vec_id"], ["trial"]
        ).groupBy("trial")
        depths = []
        for trial, cells in ground_truth.agg(collect_list("cell")).collect():
            first_distances, second_distances = self.grid.distances(vectors[[trial]])
            cell_distances = (first_distances.T + second_distances).ravel()
            depths += [
                self.cell_sizes[cell_distances < cell_distances[cell]].sum() + 1
                for cell in cells
            ]
        return int(np.quantile(depths or [1], recall, method="higher"))

    def search(self, queries: DataFrame, k: int, n_entries: int) -> DataFrame:
        """Return each query's ``k`` nearest neighbours as ``query_id, rank, vec_id, distance``.

        Queries are ``vec_id, embedding`` rows; those that :meth:`build` would drop return no
        results. Entries with the query's own id are excluded. Distances are Euclidean, in double
        precision, with ties broken by the smaller id. Duplicate queries each get their own results.
        Each query probes at least ``n_entries`` candidates, so the search is exact when
        ``n_entries`` covers the whole index.
        """
        if k < 1:
            raise ValueError("k must be positive")
        spark = queries.sparkSession
        if not self.entries.rows:
            return create_small_dataframe(spark, [], _RESULT_SCHEMA)
        shard_rows = math.ceil(
            self.entries.rows / estimate_partitions(spark, self.entries.bytes)
        )
        plan_probes = partial(
            _plan_probes,
            grid=self.grid,
            bounds=counts_to_offsets(self.cell_sizes),
            n_entries=max(n_entries, k + 1),
            shard_rows=shard_rows,
        )
        probes = checkpoint_and_measure(
            _filter_valid_vectors(queries)
            .where(size("vector") == self.length)
            .repartition(parallelism(spark))
            .withColumn("query", monotonically_increasing_id())
            .withColumn(
                "visits",
                apply_in_slices(
                    lambda: plan_probes,
                    col("vector"),
                    "array<struct<shard: long, cells: array<int>>>",
                    64 * self.length,
                ),
            )
            .selectExpr("query", "vec_id AS query_id", "vector", "inline(visits)")
        )

        # Replicate hot shards and salt the queries to spread them across the replicas.
        load = greatest(
            count("*") / _QUERIES_PER_TASK,
            F.sum(size("cells")) * 4 / TASK_BYTES.of(spark),
        )
        replica_counts = checkpoint_and_measure(
            probes.frame.groupBy("shard").agg(ceil(load).alias("copies"))
        )
        salted_probes = lookup_join(probes, replica_counts, ["shard"]).withColumn(
            "copy", expr("pmod(xxhash64(query), copies)")
        )
        replicated_entries = lookup_join(
            self._in_shards(shard_rows), replica_counts, ["shard"]
        ).withColumn("copy", expr("explode(sequence(0L, copies - 1))"))
        n_partitions = estimate_partitions(spark, self.entries.bytes + probes.bytes)
        left, right = (
            side.repartition(n_partitions, "shard", "copy").groupBy("shard", "copy")
            for side in (salted_probes, replicated_entries)
        )
        candidates = left.cogroup(right).applyInArrow(
            lambda queries, entries: _rerank(queries, entries, k),
            "query long, query_id long, vec_id long, distance double",
        )
        return top_n_per_group(
            candidates, k, ["distance", "vec_id"], ["query"]
        ).selectExpr("query_id", "int(rank) AS rank", "vec_id", "distance")

    def _in_shards(self, shard_rows: int) -> DataFrame:
        """Assign each entry a ``shard`` by hashing it to a position within its cell's range."""
        cells = np.flatnonzero(self.cell_sizes)
        cell_ranges = {
            "cell": cells.astype(np.int32),
            "first": counts_to_offsets(self.cell_sizes)[cells],
            "size": self.cell_sizes[cells],
        }
        layout = self.entries.frame.sparkSession.createDataFrame(pa.table(cell_ranges))
        position_expr = "first + pmod(xxhash64(monotonically_increasing_id()), size)"
        return self.entries.frame.join(broadcast(layout), "cell").selectExpr(
            "vec_id", "vector", "cell", f"({position_expr}) div {shard_rows} AS shard"
        )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.99
) -> DataFrame:
    """Build a :class:`MultiIndex`, calibrate it for the target ``recall``, and run the queries.

    Returns an empty DataFrame if either input is empty.
    """
    index = MultiIndex.build(vectors).for_nearest(k)
    return index.search(queries, k, index.entries_for_recall(k, recall))


def _count_cell_entries(entries: DataFrame, grid: ProductQuantizer) -> np.ndarray:
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(grid.n_cells, np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return sizes


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    ).where(
        "vec_id IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> abs(x) < double('infinity'))"
    )


def _collect_sample(rows: DataFrame, sample_size: int, n_rows: int) -> pa.Table:
    return rows.sample(
        min(1.0, sample_size / max(n_rows, 1)), seed=sample_size
    ).toArrow()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(len(vectors), length)


def _brute_force_search(
    batches: Iterable[pa.RecordBatch], ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``k`` nearest entries per batch slice for each vector in a small query set."""
    for batch in batches:
        for rows in iter_slices(batch["vector"], _VALUES_PER_BATCH):
            entries = batch[rows]
            distances = squared_distances(
                vectors, _to_matrix(entries["vector"], vectors.shape[1])
            )
            distances[ids[:, None] == entries["vec_id"].to_numpy()] = np.inf
            top_k = np.argpartition(distances, min(k, len(entries)) - 1, axis=1)[:, :k]
            trials, positions = np.nonzero(
                np.take_along_axis(distances, top_k, axis=1) < np.inf
            )
            entry_indices = top_k[trials, positions]
            columns = {
                name: entries[name].take(entry_indices) for name in ("vec_id", "cell")
            }
            columns["distance"] = distances[trials, entry_indices]
            yield pa.record_batch({"trial": trials, **columns})


def _plan_probes(
    vectors: pa.Array,
    grid: ProductQuantizer,
    bounds: np.ndarray,
    n_entries: int,
    shard_rows: int,
) -> pa.Array:
    """Return the cells to probe for each query, grouped by shard."""
    starts, plans = bounds.tolist(), []
    for vector in _to_matrix(vectors, -1):
        cells_by_shard = defaultdict(list)
        n_remaining = n_entries
        for cell in grid.cells_near(vector):
            start, end = starts[cell], starts[cell + 1]
            if start == end:
                continue
            for shard in range(start // shard_rows, (end - 1) // shard_rows + 1):
                cells_by_shard[shard].append(cell)
            n_remaining -= end - start
            if n_remaining <= 0:
                break
        plans.append(list(cells_by_shard.items()))
    return pa.array(plans, _PROBES_TYPE)


def _rerank(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest entries from its probed cells within one shard."""
    query_rows = [np.empty(0, np.int64)]
    neighbour_ids = [np.empty(0, np.int64)]
    distances = [np.empty(0)]
    if len(queries) and len(entries):
        entries = entries.sort_by("cell")
        ids = entries["vec_id"].to_numpy()
        cells = entries["cell"].to_numpy()
        vectors = _to_matrix(entries["vector"], -1)
        columns = (
            queries["query_id"].to_numpy(),
            _to_matrix(queries["vector"], -1),
            queries["cells"],
        )
        for row, (query_id, vector, probed_cells) in enumerate(zip(*columns)):
            starts = np.searchsorted(cells, probed_cells.values, "left")
            ends = np.searchsorted(cells, probed_cells.values, "right")
            offsets = counts_to_offsets(ends - starts)
            candidates = np.arange(offsets[-1]) + np.repeat(
                starts - offsets[:-1], ends - starts
            )
            candidates = candidates[ids[candidates] != query_id]
            exact_distances = np.sqrt(
                np.square(vectors[candidates] - vector).sum(axis=1)
            )
            if len(candidates) > k:
                within_cutoff = (
                    exact_distances <= np.partition(exact_distances, k - 1)[k - 1]
                )
                candidates = candidates[within_cutoff]
                exact_distances = exact_distances[within_cutoff]
            top_k = np.lexsort([ids[candidates], exact_distances])[:k]
            query_rows.append(np.full(len(top_k), row))
            neighbour_ids.append(ids[candidates[top_k]])
            distances.append(exact_distances[top_k])
    results = queries.select(["query", "query_id"]).take(np.concatenate(query_rows))
    return results.append_column(
        "vec_id", [np.concatenate(neighbour_ids)]
    ).append_column("distance", [np.concatenate(distances)])
