"""Column expressions for validating items and working with item arrays.

Items are opaque: they are compared bytewise and never trimmed, case-folded or parsed as numbers.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_size,
    coalesce,
    concat,
    from_json,
    lit,
    regexp_like,
    regexp_replace,
    sort_array,
    split,
    transform,
)
from pyspark.sql.types import ArrayType, DataType

ColumnOrName = Column | str

# The characters that separate items: space, tab, line feed, carriage return and form feed.
SEPARATORS = r" \t\n\r\f"


def tokens(text: ColumnOrName) -> Column:
    """Split a line into items, preserving order and duplicates. Null yields an empty array."""
    normalized_text = regexp_replace(
        coalesce(text, lit("")), f"[{SEPARATORS.lstrip()}]", " "
    )
    return array_remove(split(normalized_text, " "), "")


def is_valid_item(text: ColumnOrName) -> Column:
    """Check whether a value is a valid item: non-null, non-empty and free of separators."""
    return coalesce(regexp_like(text, lit(rf"\A[^{SEPARATORS}]+\z")), lit(False))


def make_labelled_item(label: str, value: Column) -> Column:
    """Build ``label=value``, replacing separators in the value with ``_``. Nulls propagate."""
    sanitized_value = regexp_replace(value.cast("string"), f"[{SEPARATORS}]", "_")
    return concat(lit(f"{label}="), sanitized_value)


def normalize_itemset(items: ColumnOrName) -> Column:
    """Return the canonical form of an itemset: deduplicated and sorted in byte order."""
    return sort_array(array_distinct(items))


def format_items(items: ColumnOrName) -> Column:
    """Join items into a single space-separated line."""
    return array_join(items, " ")


def length(items: ColumnOrName) -> Column:
    """Return the number of items as a 64-bit integer, for consistency with other counts."""
    return array_size(items).cast("long")


def leave_one_out_subsets(items: ColumnOrName) -> Column:
    """Return every subset with exactly one item removed, preserving item order."""
    return transform(items, lambda item: array_remove(items, item))


def array_literal(values: Sequence[str | float], element_type: DataType) -> Column:
    """Build an array literal, sent to the JVM as one JSON string rather than element by element."""
    return from_json(
        lit(json.dumps(values, ensure_ascii=False)), ArrayType(element_type)
    )
