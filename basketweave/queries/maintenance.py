"""Incremental table maintenance for new and corrected receipts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import approx_percentile, to_date, unix_date, when

from basketweave.functions.times import epoch_micros
from basketweave.jobs.coded_store import EncodedBasketStore
from basketweave.jobs.corrections import (
    ItemsetStore,
    TransactionStore,
    get_basket_deltas,
)
from basketweave.jobs.daily_counts import DailyItemCounts
from basketweave.operators import incremental
from basketweave.operators.threshold import Threshold
from basketweave.plans.concurrency import run_concurrently
from basketweave.plans.workspace import new_folder_path
from basketweave.queries import sql
from basketweave.queries.datasets import RECEIPTS, itemset, read_dataset, read_lines
from basketweave.sources.tables import read_table

_CORRECTED_CTE = """winner AS (
    SELECT * FROM basket_corrections
    WHERE line_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY changed_at DESC, change_id DESC) = 1
), corrected AS (
    SELECT line_id, if(op IS NULL, basket_lines.line, winner.line) AS line,
           CASE WHEN op IS NULL THEN 'kept' WHEN loaded_at IS NULL THEN 'added' ELSE 'replaced' END
               AS origin
    FROM basket_lines FULL JOIN winner USING (line_id) WHERE op IS DISTINCT FROM 'delete'
)"""


def _arrival_batch_number(
    spark: SparkSession, data_dir: str, arrival_time: Column
) -> Column:
    """Assign batch numbers 1 to 3 by approximate arrival-time tertile. Ties share a batch."""
    tertiles = approx_percentile(arrival_time, [1 / 3, 2 / 3], 100)
    cutoffs = read_table(spark, data_dir, RECEIPTS).agg(tertiles).first()[0] or [0, 0]
    return (
        when(arrival_time <= cutoffs[0], 1)
        .when(arrival_time <= cutoffs[1], 2)
        .otherwise(3)
    )


def upsert_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert item counts per sale date from three batches, one of which is delivered twice."""
    batch_number = _arrival_batch_number(spark, data_dir, epoch_micros("loaded_at"))
    receipts = read_lines(spark, data_dir, RECEIPTS)
    table = DailyItemCounts(spark, new_folder_path(spark, "daily"))
    for batch_id in (1, 2, 2, 3):
        table.load(receipts.where(batch_number == batch_id), batch_id=batch_id)
    return table.counts.read()


UPSERT_DAILY_COUNTS_SQL = f"""
WITH {sql.RECEIPTS}
SELECT sold_at::DATE AS sold_on, item, count(*) AS support, max(loaded_at) AS last_loaded_at
FROM (SELECT *, unnest(items) AS item FROM basket) WHERE sold_at IS NOT NULL GROUP BY ALL
"""


def apply_basket_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a change feed of inserts, updates and deletes, and return the updated receipts."""
    store = TransactionStore(spark, new_folder_path(spark, "receipts"))
    store.create(read_lines(spark, data_dir, RECEIPTS))
    store.apply(
        read_table(spark, data_dir, "basket_corrections"), batch_id="corrections"
    )
    return store.lines()


APPLY_BASKET_CORRECTIONS_SQL = f"WITH {_CORRECTED_CTE} SELECT * FROM corrected"


def maintain_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections to stored itemsets and report changes in support and frequent status."""
    threshold = Threshold(0.002)
    corrections = read_table(spark, data_dir, "basket_corrections")
    receipts = TransactionStore(spark, new_folder_path(spark, "receipts"))
    itemsets = ItemsetStore(
        spark, new_folder_path(spark, "itemsets"), threshold, max_len=3
    )

    receipts.create(read_lines(spark, data_dir, RECEIPTS))
    old_baskets = receipts.baskets()
    run_concurrently(
        spark,
        lambda: itemsets.create(old_baskets),
        lambda: receipts.apply(corrections, batch_id=1),
    )
    old_itemsets = itemsets.tracked()

    deltas = get_basket_deltas(
        old_baskets, receipts.baskets(), corrections.selectExpr("line_id AS basket_id")
    )
    itemsets.update(deltas, receipts.baskets(), batch_id=1)
    report = incremental.compare_itemsets(
        old_itemsets, itemsets.tracked(), deltas, threshold
    )
    return report.select(itemset(), "old_support", "new_support", "status")


MAINTAIN_ITEMSETS_SQL = f"""
WITH RECURSIVE {_CORRECTED_CTE}, version AS (
    SELECT false AS is_new, line_id, line FROM basket_lines
    UNION ALL SELECT true, line_id, line FROM corrected
), {sql.baskets("version", "line_id")}, {sql.mined(sql.share(0.002), 3, by="is_new")}, either AS (
    SELECT itemset, items AS wanted, items[1] AS item,
           if(count(*) = 2, 'stayed', if(bool_or(grp), 'entered', 'left')) AS status
    FROM frequent GROUP BY itemset, items
)
SELECT itemset, count(*) FILTER (NOT is_new) AS old_support,
       count(*) FILTER (is_new) AS new_support, status
FROM either JOIN (SELECT is_new, items, unnest(items) AS item FROM basket) USING (item)
WHERE list_has_all(items, wanted) GROUP BY itemset, status
"""


def encode_basket_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode receipts with stable item codes in three batches, one of which is delivered twice."""
    batch_number = _arrival_batch_number(
        spark, data_dir, unix_date(to_date("loaded_at"))
    )
    receipts = read_dataset(spark, data_dir, RECEIPTS)
    dated_receipts = receipts.withColumn("loaded_on", to_date("loaded_at"))
    store = EncodedBasketStore(spark, new_folder_path(spark, "coded"))
    for batch_id in (1, 2, 2, 3):
        store.load(dated_receipts.where(batch_number == batch_id), batch_id=batch_id)
    return store.baskets.read().selectExpr(
        "basket_id AS line_id",
        "array_join(CAST(codes AS ARRAY<STRING>), ' ') AS codes",
        "n_new",
    )


ENCODE_BASKET_LOADS_SQL = f"""
WITH {sql.RECEIPTS}, member AS (
    SELECT line_id, loaded_at::DATE AS loaded_on, unnest(items) AS item FROM basket
), first_seen AS (
    SELECT item, loaded_on AS since, count(*) AS support FROM member GROUP BY item, loaded_on
    QUALIFY loaded_on = min(loaded_on) OVER (PARTITION BY item)
), entry AS (
    SELECT item, since, row_number() OVER (ORDER BY since, support DESC, item) AS code
    FROM first_seen
)
SELECT line_id, coalesce(string_agg(code, ' ' ORDER BY code), '') AS codes,
       count(*) FILTER (since = loaded_on) AS n_new
FROM basket LEFT JOIN member USING (line_id) LEFT JOIN entry USING (item) GROUP BY line_id
"""
