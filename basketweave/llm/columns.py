"""Helpers for adding columns without colliding with the caller's column names."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, sha2, transform, unhex


def text_or_empty(column: str = "text") -> Column:
    """Return a string column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return unhex(sha2(text, 256))


def pack_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``temp_columns`` without name collisions."""
    aliased = (column.alias(name) for name, column in temp_columns.items())
    return df.select(F.struct("*").alias("row"), *aliased)


def unpack_rows(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Restore the columns nested by :func:`pack_rows`, adding or replacing ``new_columns``."""
    row = col("row")
    for name, column in new_columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once and add each of its fields as a column."""
    temp_name = f"fields_{uuid.uuid4().hex}"
    df = df.withColumn(temp_name, struct)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` refer to it."""
    return transform(array(value), body)[0]
