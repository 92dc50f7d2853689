"""Size thresholds for choosing physical strategies. None of them affects results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

MEBIBYTE = 1 << 20


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum table size to broadcast. Larger tables are shuffled, with hot keys salted.
BROADCAST_BYTES = IntSetting("spark.basketweave.broadcastBytes", 64 * MEBIBYTE)

# Maximum table size to sort or group in a single task. Larger tables are range-partitioned.
SERIAL_BYTES = IntSetting("spark.basketweave.serialBytes", 8 * MEBIBYTE)

# Target partition size for large tables.
TASK_BYTES = IntSetting("spark.basketweave.taskBytes", 32 * MEBIBYTE)

# Maximum size of an item list that tasks hold as an in-memory dictionary. Larger lists are joined.
DICTIONARY_BYTES = IntSetting("spark.basketweave.dictionaryBytes", 4 * MEBIBYTE)

# Maximum table size to inline in a query plan as a literal.
LITERAL_BYTES = IntSetting("spark.basketweave.literalBytes", MEBIBYTE // 4)

# A basket that could generate more combinations than this is enumerated across multiple tasks.
BASKET_COMBINATIONS = IntSetting("spark.basketweave.basketCombinations", 4_000_000)


def parallelism(spark: SparkSession) -> int:
    """Return the task count for work that is compute-heavy relative to its input size."""
    return spark.sparkContext.defaultParallelism


def estimate_partitions(spark: SparkSession, n_bytes: int) -> int:
    """Return enough partitions to keep all cores busy and each partition small."""
    return max(parallelism(spark), n_bytes // TASK_BYTES.of(spark))
