"""Reliable checkpoints that also collect size statistics.

Catalyst's size estimates are unreliable after an ``explode``, so the sizes measured here drive
every choice between broadcast and shuffle, and between single-task and distributed execution.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from basketweave.plans.limits import BROADCAST_BYTES, SERIAL_BYTES, IntSetting
from basketweave.plans.workspace import ensure_shared_folder

_WORD_BYTES = 8


@dataclass(frozen=True)
class MeasuredFrame:
    """A checkpointed DataFrame with its row count, in-memory size and any extra metrics.

    After :meth:`select` or :meth:`where`, the statistics are upper bounds.
    """

    frame: DataFrame
    rows: int
    bytes: int
    metrics: Mapping[str, Any]

    def fits(self, limit: IntSetting) -> bool:
        """Return whether the size is within the given byte limit."""
        return self.bytes <= limit.of(self.frame.sparkSession)

    @property
    def gathered(self) -> DataFrame:
        """The DataFrame, coalesced to one partition if small so that grouping avoids a shuffle."""
        return self.frame.coalesce(1) if self.fits(SERIAL_BYTES) else self.frame

    def select(self, *expressions: Column | str) -> MeasuredFrame:
        """Apply a projection, which must not increase the row size. Strings are parsed as SQL."""
        columns = (
            F.expr(expr) if isinstance(expr, str) else expr for expr in expressions
        )
        return replace(self, frame=self.frame.select(*columns))

    def where(self, condition: str) -> MeasuredFrame:
        """Filter rows, re-measuring only if the table exceeds the single-task or broadcast limit."""
        if self.fits(SERIAL_BYTES) and self.fits(BROADCAST_BYTES):
            return MeasuredFrame(self.frame.where(condition), self.rows, self.bytes, {})
        return checkpoint_and_measure(self.frame.where(condition))


def checkpoint_and_measure(
    table: DataFrame | MeasuredFrame, **metrics: str
) -> MeasuredFrame:
    """Checkpoint and measure a table in a single pass, unless it is already measured.

    ``metrics`` are additional SQL aggregate expressions to compute.
    """
    if isinstance(table, MeasuredFrame):
        if metrics.keys() <= table.metrics.keys():
            return table
        metric_values = (
            table.gathered.selectExpr(*_alias_aggregates(metrics)).first().asDict()
        )
        return replace(table, metrics={**table.metrics, **metric_values})

    ensure_shared_folder(table.sparkSession)
    row_size_sql = " + ".join(
        _size_in_bytes_sql(f"`{field.name}`", field.dataType) for field in table.schema
    )
    aggregates = {
        "_rows": "count(*)",
        "_bytes": f"coalesce(sum({row_size_sql}), 0)",
        **metrics,
    }
    observation = Observation()
    df = table.observe(
        observation, *map(F.expr, _alias_aggregates(aggregates))
    ).checkpoint()
    metric_values = dict(observation.get)
    return MeasuredFrame(
        df, metric_values.pop("_rows"), metric_values.pop("_bytes"), metric_values
    )


def as_dataframe(table: DataFrame | MeasuredFrame) -> DataFrame:
    """Unwrap a ``MeasuredFrame``, or return a DataFrame unchanged."""
    return table.frame if isinstance(table, MeasuredFrame) else table


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to reliable storage that survives executor loss."""
    ensure_shared_folder(df.sparkSession)
    return df.checkpoint()


def array_bytes(length: int) -> int:
    """Return the size :func:`checkpoint_and_measure` reports for a numeric array of this length."""
    return _WORD_BYTES * (1 + length)


def _alias_aggregates(aggregates: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in aggregates.items()]


def _size_in_bytes_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression for the approximate size of one value in Spark's row format."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload_size = f"octet_length({value_sql}) + {_WORD_BYTES}"
    elif isinstance(data_type, StructType):
        payload_size = " + ".join(
            _size_in_bytes_sql(f"{value_sql}.`{field.name}`", field.dataType)
            for field in data_type
        )
    elif not isinstance(data_type, ArrayType):
        return f"{_WORD_BYTES}L"
    elif isinstance(data_type.elementType, NumericType):
        payload_size = f"{_WORD_BYTES}L * array_size({value_sql})"
    elif isinstance(data_type.elementType, StringType):
        payload_size = f"{2 * _WORD_BYTES}L * array_size({value_sql}) + octet_length(concat_ws('', {value_sql}))"
    else:
        element_size = _size_in_bytes_sql("element", data_type.elementType)
        payload_size = (
            f"aggregate({value_sql}, 0L, (total, element) -> total + {element_size})"
        )
    return f"({_WORD_BYTES}L + coalesce({payload_size}, 0))"
