"""Text readers and writers for transactions, item counts, itemsets and per-item indexes.

Writers require a new output folder. Sorted writers choose the number of files from the data size;
reading the files in name order yields the lines in sorted order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    lit,
    ltrim,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    substring_index,
    when,
)

from basketweave.functions import formats
from basketweave.functions.items import tokens
from basketweave.plans.limits import parallelism
from basketweave.plans.measured import (
    MeasuredFrame,
    as_dataframe,
    checkpoint_and_measure,
)
from basketweave.plans.ranking import SortKeys, sort_globally, rank_rows
from basketweave.sources.files import Location

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_baskets(
    spark: SparkSession, path: str, num_partitions: int | None = None
) -> DataFrame:
    """Read one basket per line from a file, folder or glob. A blank line is an empty basket.

    ``basket_id`` is derived from the line's position in its split, so it is stable across task
    retries. It is only meaningful within the current session.
    """
    lines = _read_lines(spark, path).withColumn(
        "basket_id", monotonically_increasing_id()
    )
    if num_partitions is not None:
        lines = lines.repartition(num_partitions, "basket_id")
    return lines.select("basket_id", tokens("value").alias("items"))


def to_transaction_lines(
    rows: DataFrame, text_col: str = "line", by: Sequence[str] = ()
) -> DataFrame:
    """Format raw transaction text as one output line per row. Nulls become blank lines."""
    line = regexp_replace(coalesce(text_col, lit("")), r"[\n\r]", " ")
    return _format_lines(rows, line, by)


def write_baskets(baskets: DataFrame, path: str) -> None:
    """Write each basket's items as one line, without its id."""
    _format_lines(baskets, formats.format_item_list("items", " ")).write.text(path)


def write_item_counts(counts: DataFrame | MeasuredFrame, path: str) -> None:
    """Write ``item<TAB>support`` lines sorted by item."""
    line = concat_ws("\t", formats.validate_item("item"), "support")
    _write_sorted(counts, line, ["item"], path)


def write_ranked_items(counts: DataFrame | MeasuredFrame, path: str) -> None:
    """Write ``item<SPACE>support`` lines sorted by descending support, then by item."""
    line = concat_ws(" ", formats.validate_item("item"), "support")
    _write_sorted(counts, line, [desc("support"), "item"], path)


def read_item_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``item, support`` from either form of count file. A malformed line fails the job."""
    return _read_validated(spark, path, formats.parse_count("value"))


def write_itemsets(
    itemsets: DataFrame | MeasuredFrame, path: str, by: Sequence[str] = ()
) -> None:
    """Write ``[a, b] : <TAB>support`` lines sorted by itemset text and partitioned by ``by``."""
    # Precompute the sort key as a column; an expression would be evaluated on every comparison.
    keyed = checkpoint_and_measure(itemsets).select(
        *by, formats.format_itemset("items").alias("key"), "support"
    )
    _write_sorted(
        keyed, concat_ws(formats.COUNT_DELIMITER, "key", "support"), ["key"], path, by
    )


def read_itemsets(spark: SparkSession, path: str) -> DataFrame:
    """Read ``items, support`` from pattern files. A malformed line fails the job."""
    return _read_validated(spark, path, formats.parse_pattern("value"))


def write_item_index(
    index: DataFrame | MeasuredFrame, path: str, by: Sequence[str] = ()
) -> None:
    """Write ``item<TAB>entries`` lines sorted by item and partitioned by ``by``."""
    line = concat_ws(
        "\t", formats.validate_item("item"), formats.format_index_entries("patterns")
    )
    _write_sorted(index, line, ["item"], path, by)


def read_item_index(spark: SparkSession, path: str) -> DataFrame:
    """Read ``item, patterns`` from index files."""
    fields = {
        "item": ltrim(substring_index("value", "\t", 1)),
        "patterns": formats.parse_index_entries(substring_index("value", "\t", -1)),
    }
    return _read_validated(spark, path, fields)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``pos, line``, numbering the lines from 1 across the files in name order."""
    lines = spark.read.text(path).selectExpr(
        "value AS line",
        "_metadata.file_name",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS place",
    )
    order = ["file_name", "file_block_start", "place"]
    return rank_rows(lines, order, name="pos").select("pos", "line")


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    # Expand the glob here, or Spark would read matching hidden folders, such as uncommitted output.
    matches = [match.escaped() for match in Location(spark, path).matches()]
    if not matches:
        raise FileNotFoundError(f"nothing matches {path}")
    return spark.read.text(matches)


def _format_lines(rows: DataFrame, line: Column, by: Sequence[str] = ()) -> DataFrame:
    # Readers strip a byte order mark at the start of a file; prepend a space to preserve the item.
    value = col("value")
    escaped = when(value.startswith(_BYTE_ORDER_MARK), concat(lit(" "), value))
    return rows.select(*by, line.alias("value")).withColumn(
        "value", escaped.otherwise(value)
    )


def _write_sorted(
    table: DataFrame | MeasuredFrame,
    line: Column,
    order: SortKeys,
    path: str,
    by: Sequence[str] = (),
) -> None:
    spark = as_dataframe(table).sparkSession
    # Opening files dominates the cost of a partitioned write, so use all cores.
    sorted_rows = sort_globally(
        table, [*by, *order], tasks=parallelism(spark) if by else 1
    )
    _format_lines(sorted_rows, line, by).write.partitionBy(*by).text(path)


def _read_validated(
    spark: SparkSession, path: str, fields: dict[str, Column]
) -> DataFrame:
    parse_error = raise_error(concat(lit(f"malformed line in {path}: "), "value"))
    validated_fields = {
        name: coalesce(field, parse_error) for name, field in fields.items()
    }
    return _read_lines(spark, path).withColumns(validated_fields).drop("value")
