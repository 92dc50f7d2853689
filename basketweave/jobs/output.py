"""Helpers for publishing job output atomically and quarantining invalid rows."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, when

from basketweave.sources.files import Location

WRITE_MODES = ("errorifexists", "overwrite")

_log = logging.getLogger(__name__)


@contextmanager
def publishing(target: Location, mode: str = "errorifexists") -> Iterator[Location]:
    """Yield a hidden staging folder, and move it to ``target`` if the block succeeds.

    Fails fast if the target exists, unless ``mode`` is ``overwrite``. In that mode, the previous
    output stays readable until the new output is complete, then moves to a hidden sibling folder.
    It is not deleted, so a mistyped path cannot cause data loss.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    if mode != "overwrite" and target.exists():
        raise FileExistsError(
            f"{target.path} exists; use the mode 'overwrite' to replace it"
        )
    staging = target.sibling("staging")
    yield staging
    if mode == "overwrite" and target.exists():
        backup = target.sibling("replaced")
        target.move_to(backup)
        _log.info("the earlier content of %s is now in %s", target.path, backup.path)
    staging.move_to(target)


def first_failure_reason(checks: Mapping[str, Column]) -> Column:
    """Return the first reason whose failure condition is true for a row, or null if none is."""
    return coalesce(*(when(condition, reason) for reason, condition in checks.items()))


def split_valid_invalid(
    df: DataFrame, checks: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into valid and invalid rows, adding a ``reason`` column to the latter."""
    checked = df.withColumn("reason", first_failure_reason(checks))
    return checked.where("reason IS NULL").drop("reason"), checked.where(
        "reason IS NOT NULL"
    )


def quarantine(
    df: DataFrame, checks: Mapping[str, Column], folder: Location
) -> DataFrame:
    """Write invalid rows to ``quarantine/`` under ``folder`` and return the valid rows."""
    valid, invalid = split_valid_invalid(df, checks)
    invalid.write.parquet((folder / "quarantine").path)
    return valid
