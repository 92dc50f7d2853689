"""Formatters and parsers for the lines of result files.

==============  =======================================
item count      ``item<TAB>7`` or ``item<SPACE>7``
pattern         ``[a, b] : <TAB>7``
index entries   ``([a] : 9) , ([a, b] : 7)``
==============  =======================================

Every delimiter includes whitespace, which items cannot contain, so items with commas, colons or
brackets round-trip without escaping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    concat,
    concat_ws,
    format_string,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    regexp_like,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from basketweave.functions.items import (
    SEPARATORS,
    ColumnOrName,
    is_valid_item,
    normalize_itemset,
)

ITEM_DELIMITER = ", "
COUNT_DELIMITER = " : \t"
ENTRY_DELIMITER = " , "

# Limit counts to 18 digits so they always fit in a 64-bit integer.
_COUNT_REGEX = "[0-9]{1,18}"
_PATTERN_LINE_REGEX = rf"\A\[([^\t\n\r\f]+)\] : \t({_COUNT_REGEX})\z"
# Inside the brackets, match a space with no preceding comma or an empty first, middle or last item.
_MALFORMED_ITEM_LIST_REGEX = r"(?<!,) |\A, |, , |, \z"
_COUNT_LINE_REGEX = rf"\A[{SEPARATORS}]*+([^{SEPARATORS}]++)[{SEPARATORS}]++({_COUNT_REGEX})(?![^{SEPARATORS}])"


def validate_item(item: ColumnOrName) -> Column:
    """Return the item unchanged, or fail the job if it is null, empty or contains a separator."""
    return when(is_valid_item(item), concat(item)).otherwise(_raise_invalid_item(item))


def format_item_list(items: ColumnOrName, delimiter: str) -> Column:
    """Join items with a delimiter. An invalid item fails the job (see :func:`validate_item`)."""
    # Null items are replaced with a space, so the separator check rejects them too.
    has_separator = regexp_like(array_join(items, "", " "), lit(f"[{SEPARATORS}]"))
    items_text = array_join(items, delimiter)
    return when(
        has_separator | array_contains(items, ""), _raise_invalid_item(items_text)
    ).otherwise(items_text)


def format_itemset(items: ColumnOrName) -> Column:
    """Format an itemset as ``[a, b]``. This string is the sort key for pattern files."""
    return concat(lit("["), format_item_list(items, ITEM_DELIMITER), lit("]"))


def format_index_entries(patterns: ColumnOrName) -> Column:
    """Format an array of ``(items, support)`` structs as the entries of one index line."""

    def format_entry(pattern: Column) -> Column:
        text = concat_ws(" : ", format_itemset(pattern["items"]), pattern["support"])
        return concat(lit("("), text, lit(")"))

    return array_join(transform(patterns, format_entry), ENTRY_DELIMITER)


def parse_index_entries(entries: ColumnOrName) -> Column:
    """Parse :func:`format_index_entries` output into an array of ``(items, support)`` structs."""
    entry_regex = r"(?s)\A\(\[(.*)\] : ([0-9]+)\)\z"
    return transform(
        split(entries, ENTRY_DELIMITER),
        lambda entry: struct(
            split(regexp_extract(entry, entry_regex, 1), ITEM_DELIMITER).alias("items"),
            regexp_extract(entry, entry_regex, 2).cast("long").alias("support"),
        ),
    )


def parse_pattern(line: ColumnOrName) -> dict[str, Column]:
    """Parse a pattern line into ``items`` and ``support`` columns, both null if it is malformed."""
    items_text = regexp_extract(line, _PATTERN_LINE_REGEX, 1)
    is_valid = (items_text != "") & ~items_text.rlike(_MALFORMED_ITEM_LIST_REGEX)
    return {
        "items": when(is_valid, normalize_itemset(split(items_text, ITEM_DELIMITER))),
        "support": when(is_valid, substring_index(line, "\t", -1).try_cast("long")),
    }


def parse_count(line: ColumnOrName) -> dict[str, Column]:
    """Parse a count line into ``item`` and ``support`` columns, both null if it is malformed.

    Any separator is accepted between the two fields, and trailing tokens are ignored.
    """
    return {
        "item": nullif(regexp_extract(line, _COUNT_LINE_REGEX, 1), lit("")),
        "support": regexp_extract(line, _COUNT_LINE_REGEX, 2).try_cast("long"),
    }


def _raise_invalid_item(text: ColumnOrName) -> Column:
    message = "an item in a text file can't be null, empty or hold white space: '%s'"
    return raise_error(format_string(message, text))
