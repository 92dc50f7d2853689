"""A mining job that checkpoints each stage so that an interrupted run can be resumed."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from basketweave.jobs.file_mining import validate_arguments
from basketweave.jobs.output import publishing
from basketweave.operators.search import MiningResult, search
from basketweave.operators.threshold import Threshold
from basketweave.operators.vocabulary import count_items, build_vocabulary_from_counts
from basketweave.sources import text
from basketweave.sources.files import Location
from basketweave.sources.stored import StoredTable


class ResumableMiningJob:
    """Mines transaction files in stages: item counts, each itemset length, and the result files.

    Checkpoints are stored under ``folder``, keyed by a hash of the arguments and the input files'
    paths, sizes and modification times. A retry reuses completed stages only if all of these match.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        threshold: Threshold,
        max_len: int | None,
    ):
        validate_arguments(Location(spark, source), Location(spark, folder), max_len)
        self._spark = spark
        self._source = source
        self._threshold = threshold
        self._max_len = max_len
        run_key = repr((_fingerprint_files(spark, source), threshold, max_len))
        self._folder = (
            Location(spark, folder) / hashlib.sha256(run_key.encode()).hexdigest()[:32]
        )
        self._output = self._folder / "itemsets"

    def is_complete(self) -> bool:
        """Return whether the result has been published."""
        return self._output.exists()

    def advance(self, length: int) -> None:
        """Run and checkpoint the stages up to the given itemset length, without publishing."""
        self._mine(length if self._max_len is None else min(length, self._max_len))

    def finish(self) -> None:
        """Run any remaining stages and publish the result."""
        if not self.is_complete():
            with publishing(self._output) as staging:
                text.write_itemsets(self._mine(self._max_len).itemsets, staging.path)

    def itemsets(self) -> DataFrame:
        """Read the published itemsets."""
        if not self.is_complete():
            raise RuntimeError(f"the run in {self._folder.path} has not finished")
        return text.read_itemsets(self._spark, self._output.path)

    def _mine(self, max_len: int | None) -> MiningResult:
        baskets = text.read_baskets(self._spark, self._source)
        stage_table = self._stage(1)
        if not stage_table.exists():
            counts = count_items(baskets)
            n_baskets = counts.metrics["n_baskets"]
            frequent_items = counts.frame.where(
                f"support >= {self._threshold.count(n_baskets)}"
            ).dropna()
            stage_table.replace(
                "result", frequent_items.select("item", "support"), n_baskets=n_baskets
            )
        n_baskets = stage_table.notes()["n_baskets"]
        vocabulary = build_vocabulary_from_counts(
            stage_table.read(), n_baskets, self._threshold.count(n_baskets)
        )
        return search(vocabulary.encode(baskets), max_len, refine=self._saved_level)

    def _saved_level(self, length: int, level: DataFrame) -> DataFrame:
        """Checkpoint a level and read it back. ``level`` is not evaluated if already stored."""
        stage_table = self._stage(length)
        stage_table.replace("result", level)
        return stage_table.read()

    def _stage(self, length: int) -> StoredTable:
        return StoredTable(
            self._spark, (self._folder / "stages" / f"length-{length}").path
        )


def _fingerprint_files(spark: SparkSession, source: str) -> tuple:
    """Fingerprint files by path, size and modification time, without reading their contents."""
    files = spark.read.format("binaryFile").load(source)
    digest_sql = "bit_xor(xxhash64(path, length, modificationTime))"
    return tuple(files.selectExpr("count(*)", digest_sql).first())
