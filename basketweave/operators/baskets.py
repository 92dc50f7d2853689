"""Build baskets from text, item rows or attribute columns, and compute summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    expr,
    isnan,
    lit,
    monotonically_increasing_id,
    sort_array,
    when,
)

from basketweave.functions.items import make_labelled_item, normalize_itemset, tokens
from basketweave.plans.measured import checkpoint, checkpoint_and_measure
from basketweave.plans.ranking import with_running_total

# Emits one row per distinct item, or one null-item row for an empty basket. The outer variant
# prevents Catalyst from inferring a filter that would tokenize each line again.
EXPLODE_DISTINCT_ITEMS_SQL = "posexplode_outer(array_distinct(items)) AS (_place, item)"
EXPLODE_OCCURRENCES_SQL = "posexplode_outer(items) AS (_place, item)"
# True for exactly one row per basket after either explode above.
IS_FIRST_BASKET_ROW_SQL = "coalesce(_place, 0) = 0"


def tokenize(df: DataFrame, text_col: str = "line") -> DataFrame:
    """Replace a transaction text column with ``items``, preserving order and duplicates."""
    return df.withColumn("items", tokens(text_col)).drop(*{text_col} - {"items"})


def normalize_baskets(baskets: DataFrame) -> DataFrame:
    """Sort and deduplicate each basket's items, dropping nulls. Null baskets become empty."""
    non_null_items = expr("coalesce(array_compact(items), array())")
    return baskets.withColumn("items", normalize_itemset(non_null_items))


def with_basket_ids(baskets: DataFrame) -> DataFrame:
    """Add ``basket_id`` if missing. Generated IDs are checkpointed to stay stable on retries."""
    if "basket_id" in baskets.columns:
        return baskets
    return checkpoint(baskets.withColumn("basket_id", monotonically_increasing_id()))


def explode_baskets(baskets: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per distinct ``item``, with ``keep_cols``, for :func:`reassemble_baskets`."""
    return baskets.select(
        *keep_cols,
        expr("xxhash64(items) AS _content"),
        expr(EXPLODE_DISTINCT_ITEMS_SQL),
    )


def reassemble_baskets(
    exploded: DataFrame, keep_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate the output of :func:`explode_baskets` back to one row per basket.

    Every exploded row must be present exactly once. Baskets with the same ID are distinguished by
    content hash. Those with the same ID and content are aggregated together and then replicated,
    so the aggregates must ignore duplicates, as ``collect_set`` does.
    """
    n_copies = expr(f"count_if({IS_FIRST_BASKET_ROW_SQL}) AS _copies")
    return (
        exploded.groupBy(*keep_cols, "_content")
        .agg(*aggregates, n_copies)
        .withColumn("_copies", expr("explode(sequence(1, _copies))"))
        .drop("_content", "_copies")
    )


def gather_baskets(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Group ``basket_id, item`` rows into baskets, keeping baskets that have only null items."""
    return df.groupBy("basket_id").agg(
        sort_array(collect_set("item")).alias("items"), *aggregates
    )


def explode_items(baskets: DataFrame) -> DataFrame:
    """Return one row per item occurrence, with 1-based ``pos``, ``item`` and ``is_repeat``."""
    other_cols = [name for name in baskets.columns if name != "items"]
    # Sorting the array makes duplicates adjacent, avoiding both a shuffle and a scan per item.
    sorted_items_sql = (
        "sort_array(transform(items, (item, index) -> struct(item, index + 1L AS pos)))"
    )
    return (
        baskets.select(*other_cols, expr(f"{sorted_items_sql} AS _placed"))
        .selectExpr("*", "posexplode_outer(_placed) AS (_index, _entry)")
        .where("_entry IS NOT NULL")
        .select(
            *other_cols,
            "_entry.pos",
            "_entry.item",
            expr(
                "_index > 0 AND get(_placed, _index - 1).item <=> _entry.item AS is_repeat"
            ),
        )
    )


def count_baskets(baskets: DataFrame) -> DataFrame:
    """Return a single row with ``n_baskets``, including empty and duplicate baskets."""
    return baskets.selectExpr("count(*) AS n_baskets")


def collapse_baskets(baskets: DataFrame) -> DataFrame:
    """Deduplicate baskets by itemset, returning ``items`` and the basket count as ``weight``."""
    return normalize_baskets(baskets).groupBy("items").agg(count("*").alias("weight"))


def profile_baskets(baskets: DataFrame) -> DataFrame:
    """Compute one row of counts, vocabulary size, basket widths and density in a single scan."""
    with_sizes = baskets.selectExpr(
        "items",
        "coalesce(array_size(items), 0L) AS n_tokens",
        "coalesce(array_size(array_distinct(items)), 0L) AS width",
    )
    first_row_filter = f"FILTER (WHERE {IS_FIRST_BASKET_ROW_SQL})"
    return (
        with_sizes.selectExpr("n_tokens", "width", EXPLODE_DISTINCT_ITEMS_SQL)
        .selectExpr(
            f"count(*) {first_row_filter} AS n_baskets",
            "count_if(width = 0) AS n_empty",
            f"coalesce(sum(n_tokens) {first_row_filter}, 0) AS n_tokens",
            "count(DISTINCT item) AS n_items",
            "max(width) AS max_width",
            f"avg(width) {first_row_filter} AS mean_width",
        )
        .selectExpr("*", "try_divide(mean_width, n_items) AS density")
    )


def attributes_to_baskets(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Replace attribute columns with ``items`` of the form ``column=value``, skipping nulls."""
    items = array(*(make_labelled_item(name, col(name)) for name in attributes))
    return df.withColumn("items", array_compact(items)).drop(*attributes)


def quantile_band(df: DataFrame, column: str, n_bins: int) -> Column:
    """Build an expression that assigns a numeric column to equal-frequency bins, numbered from 1.

    Boundaries are exact: a value with ``L`` of ``P`` values strictly below it falls in bin
    ``1 + n_bins * L // P``, so equal values share a bin. Null and NaN map to null.
    """
    is_valid = col(column).isNotNull() & ~isnan(column)
    value_counts = checkpoint_and_measure(
        df.where(is_valid).groupBy(col(column).alias("value")).count(),
        n_values="coalesce(sum(count), 1)",
    )
    bin_expr = expr(
        f"1 + {n_bins} * (total - count) div {value_counts.metrics['n_values']} AS band"
    )
    lower_bounds = (
        with_running_total(value_counts, col("count"), ["value"])
        .groupBy(bin_expr)
        .agg(F.min("value"))
    )

    expression = lit(None).cast("long")
    for bin_number, lower_bound in sorted(lower_bounds.collect()):
        expression = when(col(column) >= lit(lower_bound), bin_number).otherwise(
            expression
        )
    return when(is_valid, expression)
