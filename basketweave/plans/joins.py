"""Size- and skew-aware lookup joins shared by all operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from basketweave.plans.limits import BROADCAST_BYTES, estimate_partitions
from basketweave.plans.measured import (
    MeasuredFrame,
    checkpoint,
    as_dataframe,
    checkpoint_and_measure,
)

_SALTS_PER_TASK = 4
_MAX_SALTS = 10_000
_SAMPLED_ROWS_PER_SALT = 100
_EXISTENCE_JOINS = ("left_semi", "left_anti")
_SKEW_SETTINGS = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")


def lookup_join(
    source: DataFrame | MeasuredFrame,
    lookup: DataFrame | MeasuredFrame,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``source``, whose keys may be heavily skewed, to ``lookup``. Inner and left joins only.

    Broadcasts ``lookup`` if its measured size allows, and otherwise uses :func:`shuffle_lookup_join`.
    """
    lookup = checkpoint_and_measure(lookup)
    if lookup.fits(BROADCAST_BYTES):
        return as_dataframe(source).join(broadcast(lookup.frame), list(on), how)
    return shuffle_lookup_join(source, lookup.frame, on, how)


def shuffle_lookup_join(
    source: DataFrame | MeasuredFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``source`` to a lookup table of any size, replicating lookup rows only for hot keys.

    A checkpointed source is sampled to detect hot keys. Their rows are salted by partition ID, so
    even identical rows are spread across tasks. Sampling any other source would compute it twice,
    so its skew is left to adaptive query execution (AQE), unless AQE skew joins are disabled.
    When relying on AQE, every row gets salt 0. This stops downstream operators from reusing the
    join's output partitioning, which would prevent Spark from splitting skewed partitions.

    The merge hint stops Spark from broadcasting either side based on a size estimate.
    """
    join_keys = list(on)
    lookup_rows = (
        lookup.select(*join_keys).distinct() if how in _EXISTENCE_JOINS else lookup
    )
    if isinstance(source, MeasuredFrame) or not _is_skew_join_enabled(
        lookup.sparkSession
    ):
        source = checkpoint_and_measure(source)
        hot_keys = broadcast(_find_hot_keys(source, join_keys))
        sides = (
            side.join(hot_keys, join_keys, "left")
            for side in (source.frame, lookup_rows)
        )
        left, right = (side.fillna(1, ["_salts"]) for side in sides)
    else:
        left, right = (
            side.withColumn("_salts", lit(1)) for side in (source, lookup_rows)
        )
    salted = left.selectExpr(
        "* EXCEPT (_salts)", "pmod(spark_partition_id(), _salts) AS _salt"
    )
    replicated = right.selectExpr(
        "* EXCEPT (_salts)", "explode(sequence(0, _salts - 1)) AS _salt"
    )
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def _is_skew_join_enabled(spark: SparkSession) -> bool:
    return all(spark.conf.get(setting).lower() == "true" for setting in _SKEW_SETTINGS)


def _find_hot_keys(source: MeasuredFrame, join_keys: Sequence[str]) -> DataFrame:
    """Find keys that need multiple ``_salts``. The salt budget is fixed, so the result stays small."""
    n_salts = min(
        _SALTS_PER_TASK * estimate_partitions(source.frame.sparkSession, source.bytes),
        _MAX_SALTS,
    )
    sample_size = n_salts * _SAMPLED_ROWS_PER_SALT
    sample = source.frame.select(*join_keys).sample(
        min(1.0, sample_size / max(source.rows, 1)), seed=1
    )
    salts_per_key = expr(f"int(ceil(count(*) / {_SAMPLED_ROWS_PER_SALT})) AS _salts")
    return checkpoint(sample.groupBy(*join_keys).agg(salts_per_key).where("_salts > 1"))
