"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations


def tokens(text: str = "line") -> str:
    """Build an expression that splits ``text`` on whitespace into a list of tokens."""
    return rf"regexp_extract_all(coalesce({text}, ''), '[^ \t\n\r\f]+')"


def is_item(value: str) -> str:
    """Build a predicate that checks whether ``value`` is a single token."""
    return rf"coalesce(regexp_full_match({value}, '[^ \t\n\r\f]+'), false)"


def baskets(table: str, id_col: str, text: str = "line", name: str = "basket") -> str:
    """Build a CTE that adds ``tid`` and sorted, distinct ``items`` to each row of ``table``."""
    return f"""{name} AS (
    SELECT *, {id_col} AS tid, list_sort(list_distinct({tokens(text)})) AS items FROM {table}
)"""


def share(min_support: float, min_count: int = 1) -> str:
    """Build an expression for the minimum support count given ``n`` baskets."""
    return f"greatest({min_support}::DOUBLE * n, {min_count})"


def ranked(least: str) -> str:
    """Build CTEs that rank the items with a support count of at least ``least``.

    ``member`` has one row per (tid, item), ``ranked`` contains the frequent items, and
    ``ordered`` numbers each basket's frequent items by rank.
    """
    return f"""member AS (
    SELECT tid, unnest(items) AS item, (SELECT count(*) FROM basket) AS n FROM basket
), ranked AS (
    SELECT item, n, count(*) AS support, row_number() OVER (ORDER BY count(*) DESC, item) AS rank
    FROM member GROUP BY item, n HAVING count(*) >= {least}
), ordered AS (
    SELECT tid, item, rank, ranked.n, row_number() OVER so_far AS depth,
           string_agg(item, ' ') OVER so_far AS path
    FROM member JOIN ranked USING (item) WINDOW so_far AS (PARTITION BY tid ORDER BY rank)
)"""


def grouped(n_groups: int) -> str:
    """Build a CTE that assigns a group ID (``gid``) to each item in ``ranked``."""
    return f"""grouped AS (
    SELECT item, support, rank,
           least((rank - 1) // greatest(count(*) OVER () // {n_groups}, 1) + 1, {n_groups}) AS gid
    FROM ranked
)"""


def mined(
    least: str, max_len: int | str | None, by: str = "0", source: str = "basket"
) -> str:
    """Build CTEs for the frequent itemsets (``frequent``) and their basket matches (``held``)."""
    return f"""sized AS (
    SELECT tid, {by} AS grp, items, count(*) OVER (PARTITION BY grp) AS n FROM {source}
), single AS MATERIALIZED (
    SELECT * FROM (SELECT tid, grp, n, unnest(items) AS item FROM sized)
    QUALIFY count(*) OVER (PARTITION BY grp, item) >= {least}
), held AS (
    SELECT tid, grp, n, item AS itemset, item AS last, 1::BIGINT AS n_items FROM single
    UNION ALL
    SELECT tid, grp, n, itemset || ' ' || item, item, n_items + 1
    FROM held JOIN single USING (tid, grp, n)
    WHERE item > last AND {"true" if max_len is None else f"n_items < {max_len}"}
    QUALIFY count(*) OVER (PARTITION BY grp, itemset, item) >= {least}
), frequent AS MATERIALIZED (
    SELECT grp, n, itemset, string_split(itemset, ' ') AS items, n_items, count(*) AS support
    FROM held GROUP BY grp, n, itemset, n_items
)"""


def itemset_without(item: str, items: str = "items") -> str:
    """Build an expression that formats ``items`` as an itemset string, excluding ``item``."""
    return f"array_to_string(list_filter({items}, lambda kept: kept <> {item}), ' ')"


def index_entries(source: str, by: str = "") -> str:
    """Build a query that formats the itemsets in ``source`` as inverted index entries per item."""
    return f"""SELECT {by} item, count(*) AS n_patterns,
       string_agg('([' || array_to_string(items, ', ') || '] : ' || support || ')', ' , '
                  ORDER BY support DESC, items) AS entries
FROM (SELECT *, unnest(items) AS item FROM {source}) GROUP BY {by} item"""


RECEIPTS = baskets("basket_lines", "line_id")
RECORDS = baskets("trait_lines", "record_id")
POSTS = baskets("tag_lines", "post_id")

FREQUENT_ITEMSETS = "SELECT itemset, n_items, support FROM frequent"

PAIRS = """member AS (
    SELECT tid, unnest(items) AS item FROM basket
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS held FROM member
), meeting AS (
    SELECT tid, a.item, b.item AS other, a.held, b.held AS other_held
    FROM counted a JOIN counted b USING (tid) WHERE a.item <> b.item
), pair AS (
    SELECT item, other, held, other_held, count(*) AS support FROM meeting GROUP BY ALL
)"""

WATCH_HITS = f"""{baskets("watch_sets", "watch_id", name="watch")}, hit AS (
    SELECT watch_id, tid
    FROM (SELECT watch_id, len(items) AS n_items, unnest(items) AS item FROM watch)
    JOIN (SELECT tid, unnest(items) AS item FROM basket) USING (item)
    GROUP BY watch_id, tid, n_items HAVING count(*) = n_items
)"""

SCANS = f"""scan AS (
    SELECT DISTINCT *, quantity::BIGINT * unit_cents AS cents FROM basket_scans
    WHERE basket_id IS NOT NULL AND {is_item("item")}
)"""
