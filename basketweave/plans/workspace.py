"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger(__name__)


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory, setting it as the checkpoint directory if none is set.

    Only local sessions fall back to a temporary directory, since other cluster nodes could not
    access it.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="basketweave-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    path = f"{ensure_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    _log.info("working in %s", path)
    return path


def materialize_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back.

    Unlike a checkpoint, Parquet is compressed and supports column pruning, which helps with wide rows.
    """
    path = new_folder_path(df.sparkSession, prefix)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
