"""Generate synthetic baskets that approximate the frequent patterns and widths of real ones.

The model is a Bayesian network estimated from counts. A basket's width (item count) is sampled
first. Each frequent item is then sampled in descending order of support, conditioned on the width
bucket (*band*) and the item's *context*: which of its *parents* are already in the basket. An
item's parents are the few more frequent items it co-occurs with most often. Rare items fill the
remaining slots in proportion to their support. For this weighted sampling, each item is assigned
a contiguous range of integer offsets (the ``ticket`` column), one per basket that contained it.

Tasks hold the network in memory; a relative support threshold bounds its size regardless of the
basket count. The full item list stays distributed. The model stores aggregates, but provides no
formal privacy guarantee.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from basketweave.operators.baskets import normalize_baskets, gather_baskets
from basketweave.operators.pairs import count_encoded_pairs
from basketweave.operators.threshold import Threshold
from basketweave.operators.vocabulary import (
    EncodedBaskets,
    count_items,
    build_vocabulary_from_counts,
)
from basketweave.plans.concurrency import run_concurrently
from basketweave.plans.joins import lookup_join
from basketweave.plans.limits import estimate_partitions
from basketweave.plans.measured import array_bytes
from basketweave.plans.ranking import with_running_total, top_n_per_group
from basketweave.sources.files import Location

_N_PARENTS = 6
_N_CONTEXTS = 1 << _N_PARENTS
_CONTEXT_BITS = 1 << np.arange(_N_PARENTS)
_WIDTH_BAND_SQL = "int(2 * log2(width + 1))"
# Each block is seeded separately, so the output does not depend on partitioning or task retries.
_BLOCK_BASKETS = 4096


@dataclass(frozen=True)
class BasketGenerator:
    """A model persisted as the ``items``, ``widths`` and ``cells`` tables plus ``network.json``."""

    folder: Location

    @classmethod
    def fit(cls, baskets: DataFrame, min_support: float, path: str) -> BasketGenerator:
        """Fit on all baskets and save to a new folder. Items below ``min_support`` are rare."""
        folder = Location(baskets.sparkSession, path)
        normalized = normalize_baskets(baskets).selectExpr(
            "items", "size(items) AS width"
        )
        counts = count_items(normalized)
        n_baskets = counts.metrics["n_baskets"]
        min_count = Threshold(min_support).count(n_baskets)
        encoded = build_vocabulary_from_counts(counts, n_baskets, min_count).encode(
            normalized, keep=["width"]
        )
        parents = _choose_parents(encoded)

        supports = counts.where("item IS NOT NULL").select("item", "support")
        items = with_running_total(
            supports, col("support"), [desc("support"), "item"], name="end"
        )
        widths = (
            encoded.frame.groupBy("width")
            .count()
            .withColumn("band", expr(_WIDTH_BAND_SQL))
        )
        run_concurrently(
            folder.spark,
            lambda: items.write.parquet((folder / "items").path),
            lambda: widths.write.parquet((folder / "widths").path),
            lambda: _count_cells(encoded, parents).write.parquet(
                (folder / "cells").path
            ),
        )
        (folder / "network.json").write_json(
            {"min_count": min_count, "parents": parents.tolist()}
        )
        return cls(folder)

    def generate(self, n_baskets: int, seed: int) -> DataFrame:
        """Generate baskets with a 1-based ``basket_id`` and sorted ``items``.

        The output is deterministic given the model and arguments. A model fitted on no items
        generates empty baskets.
        """
        basket_ids = self.folder.spark.range(1, n_baskets + 1).toDF("basket_id")
        basket_items = basket_ids.selectExpr("basket_id", "string(NULL) AS item")
        width_counts = sorted(
            self._table("widths").select("width", "band", "count").collect()
        )
        total_support = sum(width * count for width, _, count in width_counts)
        if total_support:
            samples = self._draw_tickets(
                n_baskets, seed, np.array(width_counts), total_support
            )
            basket_items = basket_items.unionByName(
                self._redeem(samples, total_support)
            )
        return gather_baskets(basket_items)

    def _draw_tickets(
        self, n_baskets: int, seed: int, width_counts: np.ndarray, total_support: int
    ) -> DataFrame:
        spark = self.folder.spark
        network = (self.folder / "network.json").read_json()
        widths, width_bands, weights = width_counts.T
        frequent = self._table("items").where(f"support >= {network['min_count']}")
        ends = np.array(
            [0, *sorted(end for (end,) in frequent.select("end").collect())]
        )
        parents = np.array(network["parents"], dtype=np.int64)
        probs = spark.sparkContext.broadcast(
            self._chances(len(ends), width_bands.max() + 1)
        )

        def sample_block(block: int) -> pa.RecordBatch:
            rng = np.random.default_rng([seed, block])
            block_start = block * _BLOCK_BASKETS
            size = min(_BLOCK_BASKETS, n_baskets - block_start)
            width_idx = rng.choice(len(weights), size, p=weights / weights.sum())
            bands = width_bands[width_idx]
            present = np.zeros((len(ends), size), dtype=bool)
            for code in range(1, len(ends)):
                contexts = _CONTEXT_BITS @ present[parents[code]]
                present[code] = rng.random(size) < probs.value[code, bands, contexts]
            codes, basket_idx = np.nonzero(present)
            offsets = ends[codes] - 1
            if ends[-1] < total_support:
                slots = np.repeat(
                    np.arange(size), (widths[width_idx] - present.sum(0)).clip(0)
                )
                basket_idx = np.append(basket_idx, slots)
                offsets = np.append(
                    offsets, rng.integers(ends[-1], total_support, len(slots))
                )
            return pa.record_batch(
                {"basket_id": block_start + basket_idx + 1, "ticket": offsets}
            )

        def sample_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(sample_block, batch["id"].to_pylist())

        n_bytes = n_baskets * array_bytes(total_support // int(weights.sum()))
        blocks = spark.range(
            0, -(-n_baskets // _BLOCK_BASKETS), 1, estimate_partitions(spark, n_bytes)
        )
        return blocks.mapInArrow(sample_partition, "basket_id long, ticket long")

    def _chances(self, n_codes: int, n_bands: int) -> np.ndarray:
        """Build the conditional probability table, indexed by code, band and context.

        A context unseen in a band falls back to its pooled rate over all bands.
        """
        cells = self._table("cells").toArrow()
        index = tuple(cells[name].to_numpy() for name in ("code", "band", "context"))
        n_total, n_present = np.zeros((2, n_codes, n_bands, _N_CONTEXTS))
        n_total[index], n_present[index] = (
            cells["seen"].to_numpy(),
            cells["held"].to_numpy(),
        )
        pooled = n_present.sum(1, keepdims=True) / n_total.sum(1, keepdims=True).clip(1)
        return np.where(n_total > 0, n_present / n_total.clip(1), pooled).astype(
            np.float32
        )

    def _redeem(self, samples: DataFrame, total_support: int) -> DataFrame:
        """Map sampled offsets to items with a binned range join.

        This runs as an equi-join on equal-width bins, with about as many bins as items.
        """
        items = self._table("items").withColumn("start", expr("`end` - support"))
        bin_size = -(-total_support // items.count())
        bins_expr = f"explode(sequence(start div {bin_size}, (`end` - 1) div {bin_size})) AS stretch"
        binned = samples.selectExpr("*", f"ticket div {bin_size} AS stretch")
        candidates = lookup_join(binned, items.selectExpr("*", bins_expr), ["stretch"])
        return candidates.where("start <= ticket AND ticket < `end`").select(
            "basket_id", "item"
        )

    def _table(self, name: str) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / name).path)


def _choose_parents(baskets: EncodedBaskets) -> np.ndarray:
    """Return a row of parents for each item code, padded with code 0, which no basket contains."""
    top_pairs = top_n_per_group(
        count_encoded_pairs(baskets),
        _N_PARENTS,
        [desc("support"), "item_2"],
        ["item_1"],
    )
    parents = np.zeros((baskets.vocabulary.table.rows + 1, _N_PARENTS), dtype=np.int64)
    for code, rank, parent in top_pairs.select("item_1", "rank", "item_2").collect():
        parents[code, rank - 1] = parent
    return parents


def _count_cells(baskets: EncodedBaskets, parents: np.ndarray) -> DataFrame:
    """Count baskets (``seen``) and those with the item (``held``) per ``code, band, context``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_band = {}
        for batch in batches:
            present = np.zeros((len(parents), len(batch)), dtype=bool)
            basket_idx = np.repeat(
                np.arange(len(batch)), batch["codes"].value_lengths().to_numpy()
            )
            present[batch["codes"].flatten().to_numpy(), basket_idx] = True
            bands, band_idx = np.unique(batch["band"].to_numpy(), return_inverse=True)
            cells = np.zeros((len(bands), len(parents), _N_CONTEXTS, 2), dtype=np.int64)
            for code in range(1, len(parents)):
                contexts = _CONTEXT_BITS @ present[parents[code]]
                np.add.at(
                    cells, (band_idx, code, contexts, present[code].astype(np.intp)), 1
                )
            for band, counts in zip(bands.tolist(), cells):
                counts_by_band[band] = counts_by_band.get(band, 0) + counts
        for band, cells in counts_by_band.items():
            codes, contexts = np.nonzero(cells.sum(2))
            counts = cells[codes, contexts]
            columns = [
                codes,
                np.full(len(codes), band),
                contexts,
                counts.sum(1),
                counts[:, 1],
            ]
            yield pa.record_batch(
                columns, names=["code", "band", "context", "seen", "held"]
            )

    return (
        baskets.frame.selectExpr("codes", f"{_WIDTH_BAND_SQL} AS band")
        .mapInArrow(
            count_partition, "code long, band long, context long, seen long, held long"
        )
        .groupBy("code", "band", "context")
        .agg(expr("sum(seen) AS seen"), expr("sum(held) AS held"))
    )
