"""Build a globally sorted web archive index in which captures of the same URL are adjacent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    rpad,
    sort_array,
    split,
    struct,
    to_json,
    when,
)

from basketweave.llm.columns import text_or_empty
from basketweave.llm.external_merge import MergeLimits, merge_sorted

# Skips the scheme, userinfo and "www", then captures the host, port, path and query.
_URL_REGEX = (
    r"^(?:[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?)?(?:www\d*\.)?"
    r"([^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"
)
_DEFAULT_PORTS = (":80", ":443")
_ADDED_COLUMNS = ("position", "url_key", "timestamp", "line")


def url_key(url: Column) -> Column:
    """Canonicalize a URL into a SURT-style sort key such as ``org,example)/path?a=1&b=2``.

    Lowercases the URL, reverses the host labels and sorts the query parameters. Strips the scheme,
    userinfo, ``www``, default port, trailing slash and fragment. Whitespace becomes ``%20``.
    """
    clean_url = regexp_replace(lower(coalesce(url, lit(""))), r"[\x00-\x20]", "%20")
    host, port, path, query = (
        regexp_extract(clean_url, _URL_REGEX, group) for group in range(1, 5)
    )
    sorted_query = array_join(sort_array(array_remove(split(query, "&"), "")), "&")
    base_key = concat(
        array_join(reverse(split(host, r"\.")), ","),
        when(port.isin(*_DEFAULT_PORTS), "").otherwise(port),
        lit(")/"),
        btrim(path, lit("/")),
    )
    return concat_ws("?", base_key, nullif(sorted_query, lit("")))


def build_capture_index(
    captures: DataFrame, limits: MergeLimits = MergeLimits()
) -> DataFrame:
    """Sort captures by ``url_key``, then ``timestamp``, and add a sequential ``position``.

    Expects a ``url`` and an ISO ``date`` in UTC, as returned by ``read_captures``. Other columns
    are preserved and used as tiebreakers. Null URLs and dates are treated as empty, and duplicate
    rows are kept. The result is globally sorted, and writing its ``line`` column as text produces
    a CDXJ index.
    """
    captures = captures.drop(*_ADDED_COLUMNS)
    timestamp = rpad(regexp_replace(text_or_empty("date"), r"\D", ""), 14, "0")
    line = concat_ws(" ", url_key(col("url")), timestamp, to_json(struct("*")))
    parts = split("line", " ", 3)
    return (
        merge_sorted(captures.select(line.alias("line")), limits)
        .withColumns(
            {
                "url_key": parts[0],
                "timestamp": parts[1],
                "capture": from_json(parts[2], captures.schema),
            }
        )
        .select(*_ADDED_COLUMNS, "capture.*")
    )
