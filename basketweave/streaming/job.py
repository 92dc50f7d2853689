"""Base class for streaming jobs and a helper for replaying a table as a stream."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketweave.plans.limits import parallelism
from basketweave.plans.workspace import new_folder_path
from basketweave.sources.files import Location
from basketweave.sources.stored import BatchId, CombineFn, StoredTable
from basketweave.sources.text import to_transaction_lines


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one folder.

    After a failure, Spark redelivers the last batch with the same id. Each table skips batches it
    has already committed, so every row is applied exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: BatchId) -> None:
        """Process one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the latest batch."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or restart the job. By default, it processes all available data and stops."""
        return (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.folder}/position")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def _table(
        self, name: str, combine: CombineFn | None = None, part: str | None = None
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", combine, part)


def replay(
    df: DataFrame,
    order_col: str,
    job: StreamJob,
    n_batches: int = 3,
    as_text: bool = False,
    backlog: int = 1,
) -> DataFrame:
    """Backfill a job by replaying ``df`` as an ordered file stream, and return the job's result.

    The first batch is ``backlog`` times as large as the others. The job is stopped and restarted
    after it, so a backfill also exercises checkpoint recovery. With ``as_text``, the ``line``
    column is streamed as transaction text files instead of Parquet.
    """
    spark = df.sparkSession
    folder = Location(spark, new_folder_path(spark, "replay"))
    staging_dir = folder / "outbox"
    input_dir = folder / "inbox"

    n_chunks = backlog + n_batches - 1
    files_per_chunk = max(parallelism(spark), len(df.inputFiles()) // n_chunks)
    rows = df.repartitionByRange(n_chunks * files_per_chunk, order_col)
    rows, file_format = (
        (to_transaction_lines(rows), "text") if as_text else (rows, "parquet")
    )
    rows.write.format(file_format).save(staging_dir.path)

    input_dir.make_folder()
    reader = spark.readStream.format(file_format).schema(rows.schema)
    names = staging_dir.names()
    n_initial = backlog * files_per_chunk
    for files, max_files in (
        (names[:n_initial], n_initial),
        (names[n_initial:], files_per_chunk),
    ):
        for name in files:
            (staging_dir / name).move_to(input_dir / name)
        job.start(
            reader.option("maxFilesPerTrigger", max_files).load(input_dir.path)
        ).awaitTermination()
    return job.result()
