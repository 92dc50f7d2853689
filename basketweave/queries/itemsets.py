"""Frequent itemset queries, including top-k, high-utility, taxonomy and sequential variants."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from basketweave.functions.items import is_valid_item, format_items
from basketweave.jobs.scans import clean_scans
from basketweave.operators import (
    baskets,
    mining,
    patterns,
    sequences,
    taxonomy,
    top_k,
    utility,
)
from basketweave.operators.mining import frequent_itemsets
from basketweave.operators.threshold import Threshold
from basketweave.plans.joins import lookup_join
from basketweave.plans.measured import checkpoint
from basketweave.queries import sql
from basketweave.queries.datasets import (
    CHOSEN_ITEM,
    RECEIPTS,
    RECORDS,
    itemset,
    format_itemsets,
    n_items,
    read_dataset,
)
from basketweave.sources.tables import read_table


def order_brand_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets of up to three brands that co-occur in at least 0.4% of orders."""
    lines = read_table(spark, data_dir, "lineitem", spread_by="l_orderkey")
    brands = read_table(spark, data_dir, "part").where(is_valid_item("p_brand"))
    order_brands = lookup_join(
        lines.selectExpr("l_orderkey AS basket_id", "l_partkey"),
        brands.selectExpr("p_partkey AS l_partkey", "p_brand AS item"),
        ["l_partkey"],
        "left",
    )
    orders = checkpoint(baskets.gather_baskets(order_brands))
    return format_itemsets(frequent_itemsets(orders, Threshold(0.004), max_len=3))


ORDER_BRAND_ITEMSETS_SQL = f"""
WITH RECURSIVE basket AS (
    SELECT l_orderkey AS tid, list(DISTINCT p_brand) FILTER ({sql.is_item("p_brand")}) AS items
    FROM lineitem LEFT JOIN part ON l_partkey = p_partkey GROUP BY l_orderkey
), {sql.mined(sql.share(0.004), 3)}
{sql.FREQUENT_ITEMSETS}
"""


def order_part_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sets of parts ordered together at least twice. The vocabulary grows with the data."""
    lines = read_table(spark, data_dir, "lineitem", spread_by="l_orderkey")
    parts = lines.selectExpr("l_orderkey AS basket_id", "string(l_partkey) AS item")
    orders = checkpoint(baskets.gather_baskets(parts))
    return format_itemsets(frequent_itemsets(orders, Threshold(min_count=2), max_len=3))


ORDER_PART_ITEMSETS_SQL = f"""
WITH RECURSIVE basket AS (
    SELECT l_orderkey AS tid, list(DISTINCT l_partkey::VARCHAR) AS items
    FROM lineitem WHERE l_partkey IS NOT NULL GROUP BY l_orderkey
), {sql.mined("2", 3)}
{sql.FREQUENT_ITEMSETS}
"""


def document_token_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sets of up to three tokens found in at least 30% of documents (very wide baskets)."""
    documents = read_table(spark, data_dir, "documents", spread_by="doc_id")
    token_baskets = baskets.tokenize(
        documents.selectExpr("doc_id AS basket_id", "text"), "text"
    )
    return format_itemsets(frequent_itemsets(token_baskets, Threshold(0.3), max_len=3))


DOCUMENT_TOKEN_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.baskets("documents", "doc_id", "text")}, {sql.mined(sql.share(0.3), 3)}
{sql.FREQUENT_ITEMSETS}
"""


def attribute_value_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent combinations of order status, priority, customer segment and price quartile."""
    price_quartile = baskets.quantile_band(
        read_table(spark, data_dir, "orders"), "o_totalprice", 4
    )
    orders = read_table(spark, data_dir, "orders", spread_by="o_orderkey").select(
        col("o_orderkey").alias("basket_id"),
        col("o_custkey").alias("c_custkey"),
        col("o_orderstatus").alias("status"),
        col("o_orderpriority").alias("priority"),
        price_quartile.alias("price"),
    )
    customers = read_table(spark, data_dir, "customer")
    segments = customers.selectExpr("c_custkey", "c_mktsegment AS segment")
    attribute_baskets = baskets.attributes_to_baskets(
        lookup_join(orders, segments, ["c_custkey"], "left").drop("c_custkey"),
        ["status", "priority", "segment", "price"],
    )
    # Deduplicate into weighted baskets: only a few hundred are distinct, regardless of order count.
    weighted_baskets = baskets.with_basket_ids(
        baskets.collapse_baskets(attribute_baskets)
    )
    return format_itemsets(
        frequent_itemsets(weighted_baskets, Threshold(0.015), weight="weight")
    )


ATTRIBUTE_VALUE_ITEMSETS_SQL = rf"""
WITH RECURSIVE banded AS (
    SELECT o_orderkey, 1 + 4 * (rank() OVER (ORDER BY o_totalprice) - 1) // count(*) OVER () AS band
    FROM orders WHERE NOT isnan(o_totalprice)
), basket AS (
    SELECT o_orderkey AS tid, list_distinct(list_transform(
        ['status=' || o_orderstatus, 'priority=' || o_orderpriority,
         'segment=' || c_mktsegment, 'price=' || band],
        lambda item: regexp_replace(item, '[ \t\n\r\f]', '_', 'g'))) AS items
    FROM orders LEFT JOIN banded USING (o_orderkey) LEFT JOIN customer ON o_custkey = c_custkey
), {sql.mined(sql.share(0.015), None)}
{sql.FREQUENT_ITEMSETS}
"""


def event_type_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all combinations of up to five event types that occur for the same user and day."""
    events = read_table(spark, data_dir, "events").dropna(subset=["user_id", "ts"])
    actions = events.where(is_valid_item("event_type")).selectExpr(
        "struct(user_id, to_date(ts) AS day) AS basket_id", "event_type AS item"
    )
    weighted_baskets = baskets.with_basket_ids(
        baskets.collapse_baskets(baskets.gather_baskets(actions))
    )
    return format_itemsets(
        mining.count_item_combinations(weighted_baskets, max_len=5, weight="weight")
    )


EVENT_TYPE_COMBINATIONS_SQL = f"""
WITH RECURSIVE basket AS MATERIALIZED (
    SELECT row_number() OVER () AS tid, list(DISTINCT event_type) AS items FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND {sql.is_item("event_type")}
    GROUP BY user_id, ts::DATE
), {sql.mined("1", 5)}
{sql.FREQUENT_ITEMSETS}
"""


def long_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets of any length that occur in at least 10% of the dense records."""
    return format_itemsets(
        frequent_itemsets(read_dataset(spark, data_dir, RECORDS), Threshold(0.1))
    )


LONG_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.RECORDS}, {sql.mined(sql.share(0.1), None)}
{sql.FREQUENT_ITEMSETS}
"""


def itemsets_containing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets containing ``CHOSEN_ITEM``, at a lower support than a full run could afford."""
    receipts = read_dataset(spark, data_dir, RECEIPTS)
    itemsets = mining.itemsets_containing(
        receipts, CHOSEN_ITEM, Threshold(0.001), max_len=4
    )
    return format_itemsets(itemsets)


ITEMSETS_CONTAINING_SQL = f"""
WITH RECURSIVE {sql.RECEIPTS}, {sql.mined(sql.share(0.001), 4)}
{sql.FREQUENT_ITEMSETS} WHERE list_contains(items, '{CHOSEN_ITEM}')
"""


def weighted_combinations_containing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support and total self-scan basket value for combinations with ``CHOSEN_ITEM``."""
    raw_scans = read_table(spark, data_dir, "basket_scans")
    matching_ids = raw_scans.where(col("item") == CHOSEN_ITEM).select("basket_id")
    scans = clean_scans(
        lookup_join(raw_scans, matching_ids, ["basket_id"], "left_semi")
    )
    weighted_baskets = baskets.gather_baskets(
        scans, expr("coalesce(sum(cents), 0) AS weight")
    )
    itemsets = mining.count_item_combinations(
        weighted_baskets, max_len=3, containing=CHOSEN_ITEM, sums=["weight"]
    )
    return itemsets.select(itemset(), "support", "weight")


WEIGHTED_COMBINATIONS_CONTAINING_SQL = f"""
WITH RECURSIVE {sql.SCANS}, basket AS (
    SELECT basket_id AS tid, list(DISTINCT item) AS items, coalesce(sum(cents), 0) AS value
    FROM scan GROUP BY basket_id HAVING bool_or(item = '{CHOSEN_ITEM}')
), member AS (
    SELECT tid, value, unnest(items) AS item FROM basket
)
SELECT array_to_string(items, ' ') AS itemset, count(*) AS support, sum(value)::BIGINT AS weight
FROM (SELECT DISTINCT tid, value, list_sort(list_distinct(['{CHOSEN_ITEM}', a.item, b.item])) items
      FROM member a JOIN member b USING (tid, value))
GROUP BY items
"""


def itemsets_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all stores in one job, with minimum support relative to each store's basket count."""
    receipts = read_dataset(spark, data_dir, RECEIPTS)
    itemsets = frequent_itemsets(
        receipts, Threshold(0.01, min_count=3), max_len=3, by=["store_id"]
    )
    return itemsets.select("store_id", itemset(), "support", "n_baskets")


ITEMSETS_PER_STORE_SQL = f"""
WITH RECURSIVE {sql.RECEIPTS}, {sql.mined(sql.share(0.01, 3), 3, by="store_id")}
SELECT grp AS store_id, itemset, support, n AS n_baskets FROM frequent
"""


def rank_patterns_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table that ranks the frequent itemsets containing each item."""
    itemsets = frequent_itemsets(
        read_dataset(spark, data_dir, RECEIPTS), Threshold(0.002), max_len=3
    )
    return patterns.rank_patterns(itemsets).select("item", itemset(), "support", "rank")


RANK_PATTERNS_PER_ITEM_SQL = f"""
WITH RECURSIVE {sql.RECEIPTS}, {sql.mined(sql.share(0.002), 3)}
SELECT item, itemset, support,
       row_number() OVER (PARTITION BY item ORDER BY support DESC, items) AS rank
FROM (SELECT *, unnest(items) AS item FROM frequent)
"""


def top_k_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most frequent pairs and triples, without requiring a support threshold."""
    top_itemsets = top_k.mine_top_k_itemsets(
        read_dataset(spark, data_dir, RECEIPTS), k=1000, max_len=3
    )
    return top_itemsets.select(itemset(), "support", "rank")


TOP_K_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.RECEIPTS}, {sql.PAIRS}, thousandth_pair AS MATERIALIZED (
    SELECT support FROM pair WHERE item < other ORDER BY support DESC LIMIT 1 OFFSET 999
), floored AS (
    SELECT *, (SELECT coalesce(min(support), 1) FROM thousandth_pair) AS assured FROM basket
), {sql.mined("grp", 3, by="assured", source="floored")}
SELECT itemset, support, row_number() OVER (ORDER BY support DESC, itemset) AS rank
FROM frequent WHERE n_items > 1 QUALIFY rank <= 1000
"""


def high_revenue_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sets of up to three items with at least 0.2% of self-scan revenue, at any support."""
    scans = clean_scans(
        read_table(spark, data_dir, "basket_scans", spread_by="basket_id")
    )
    sales = scans.where("quantity > 0 AND cents > 0").withColumnRenamed(
        "cents", "utility"
    )
    itemsets = utility.mine_high_utility_itemsets(sales, Fraction(1, 500), max_len=3)
    return itemsets.select(itemset(), "support", col("utility").alias("revenue_cents"))


HIGH_REVENUE_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.SCANS}, sale AS MATERIALIZED (
    SELECT basket_id, item, sum(cents) AS cents FROM scan
    WHERE quantity > 0 AND unit_cents > 0 GROUP BY ALL
), held AS (
    SELECT basket_id, item AS itemset, item AS last, 1 AS n_items, cents AS earned FROM sale
    UNION ALL
    SELECT basket_id, itemset || ' ' || item, item, n_items + 1, earned + cents
    FROM held JOIN sale USING (basket_id) WHERE item > last AND n_items < 3
)
SELECT itemset, count(*) AS support, sum(earned)::BIGINT AS revenue_cents FROM held
GROUP BY itemset HAVING 500 * sum(earned) >= (SELECT sum(cents) FROM sale)
"""


def taxonomy_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets across all taxonomy levels, including those frequent only at category level."""
    edges = read_table(spark, data_dir, "item_parents").where(is_valid_item("parent"))
    receipts = read_dataset(spark, data_dir, RECEIPTS)
    return format_itemsets(
        taxonomy.mine_taxonomy_itemsets(receipts, edges, Threshold(0.01), max_len=3)
    )


TAXONOMY_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.RECEIPTS}, reached AS (
    SELECT tid, unnest(items) AS item FROM basket
    UNION
    SELECT tid, parent FROM reached JOIN item_parents ON child = item AND {sql.is_item("parent")}
), extended AS (
    SELECT tid, list(item) FILTER (item IS NOT NULL) AS items
    FROM basket LEFT JOIN reached USING (tid) GROUP BY tid
), ancestry AS (
    SELECT child AS item, parent AS ancestor FROM item_parents WHERE {sql.is_item("parent")}
    UNION
    SELECT item, parent FROM ancestry JOIN item_parents ON child = ancestor
    WHERE {sql.is_item("parent")}
), {sql.mined(sql.share(0.01), 3, source="extended")}
{sql.FREQUENT_ITEMSETS} WHERE itemset NOT IN (
    SELECT itemset FROM (SELECT *, unnest(items) AS item FROM frequent) JOIN ancestry USING (item)
    WHERE ancestor <> item AND list_contains(items, ancestor)
)
"""


def shopper_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequences of two or three items bought on separate visits by at least 5% of shoppers."""
    receipts = read_dataset(spark, data_dir, RECEIPTS)
    frequent_sequences = sequences.mine_frequent_sequences(
        receipts, "shopper_id", "sold_at", Threshold(0.05), 3
    )
    return frequent_sequences.select(
        format_items("path").alias("path"), n_items("path"), "support"
    )


SHOPPER_SEQUENCES_SQL = f"""
WITH RECURSIVE {sql.RECEIPTS}, dated AS (
    SELECT *, count(DISTINCT shopper_id) OVER () AS n FROM basket
    WHERE shopper_id IS NOT NULL AND sold_at IS NOT NULL
), visit AS MATERIALIZED (
    SELECT * FROM (SELECT shopper_id, n, sold_at, unnest(items) AS item FROM dated)
    QUALIFY count(DISTINCT shopper_id) OVER (PARTITION BY item) >= {sql.share(0.05)}
), followed AS (
    SELECT shopper_id, n, item AS path, 1::BIGINT AS n_items, min(sold_at) AS ended
    FROM visit GROUP BY ALL
    UNION ALL
    SELECT shopper_id, n, path || ' ' || item, n_items + 1, min(sold_at)
    FROM followed JOIN visit USING (shopper_id, n) WHERE sold_at > ended AND n_items < 3
    GROUP BY shopper_id, n, path, item, n_items
    QUALIFY count(*) OVER (PARTITION BY path, item) >= {sql.share(0.05)}
)
SELECT path, n_items, count(*) AS support FROM followed WHERE n_items > 1 GROUP BY ALL
"""
