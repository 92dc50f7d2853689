"""Helpers for building small DataFrames and normalizing results for comparison."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from basketweave.sources.tables import create_small_dataframe


def make_baskets_df(spark: SparkSession, baskets: Iterable) -> DataFrame:
    """Create a baskets DataFrame from lists of items, with IDs starting at 0."""
    return create_small_dataframe(
        spark, enumerate(baskets), "basket_id long, items array<string>"
    )


def collect_supports(
    itemsets_df: DataFrame, column: str = "support"
) -> dict[tuple[str, ...], int]:
    """Map each itemset to its value in ``column``, asserting that itemsets are unique."""
    pairs = [(tuple(row["items"]), row[column]) for row in itemsets_df.collect()]
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, joining arrays with spaces."""
    collected = (result.select(*columns) if columns else result).collect()
    return sort_rows(
        tuple(" ".join(value) if isinstance(value, list) else value for value in row)
        for row in collected
    )


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, excluding floats from the sort key because they are inexact."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(records, key=sort_key)


def read_part_lines(folder: str | Path) -> list[str]:
    """Read the lines of a directory's part files in filename order."""
    content = b"".join(
        path.read_bytes() for path in sorted(Path(folder).glob("part-*"))
    )
    return content.decode().split("\n")[:-1]


def read_table_rows(folder: str, table_name: str) -> list[dict]:
    """Read a Parquet table's rows without Spark."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def assert_matches_sql(result: pa.Table, statement: str, folder: str) -> None:
    """Assert that the result's columns and rows match a DuckDB query on the tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        relation = connection.sql(statement)
        columns = relation.columns
        expected = sort_rows(relation.fetchall())
    assert sorted(result.column_names) == sorted(columns)
    actual = sort_rows(zip(*(result[name].to_pylist() for name in columns)))
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} should be {expected_row}"


def _values_match(value: object, expected: object) -> bool:
    if isinstance(value, float) and expected is not None:
        return math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-12)
    return value == expected
