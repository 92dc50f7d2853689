"""Helpers for reading Parquet tables from a folder and creating small in-memory DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketweave.plans.limits import MEBIBYTE, TASK_BYTES, parallelism
from basketweave.sources.files import Location

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * MEBIBYTE
_MIN_CORE_UTILIZATION = 0.75


def read_table(
    spark: SparkSession, folder: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    ``spread_by`` names a high-cardinality column. A small table whose splits would leave many
    cores idle is repartitioned by it, since processing a basket costs far more than shuffling it.
    Large tables are never shuffled here.
    """
    location = Location(spark, folder) / f"{name}.parquet"
    df = spark.read.parquet(location.path)
    if spread_by is None or _has_enough_splits(df, location.size()):
        return df
    return df.repartition(parallelism(spark), spread_by)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it requires no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _has_enough_splits(df: DataFrame, n_bytes: int) -> bool:
    spark = df.sparkSession
    min_splits = _MIN_CORE_UTILIZATION * parallelism(spark)
    if n_bytes >= parallelism(spark) * TASK_BYTES.of(spark):
        return True
    if n_bytes < min_splits * _MIN_SPLIT_BYTES:
        return False
    # Row groups are never split, so some splits may be empty. This count reads no columns.
    return df.select(spark_partition_id()).distinct().count() >= min_splits
