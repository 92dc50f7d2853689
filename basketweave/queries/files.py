"""Mining jobs with file-based input and output."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from basketweave.functions.formats import format_index_entries
from basketweave.functions.items import length
from basketweave.jobs.file_mining import (
    MiningOutput,
    count_files,
    mine_files,
    mine_from_ranks,
)
from basketweave.jobs.requests import run_requests
from basketweave.jobs.resumable import ResumableMiningJob
from basketweave.operators.baskets import count_baskets
from basketweave.operators.items import find_frequent_items, rank_items
from basketweave.operators.threshold import Threshold
from basketweave.plans.workspace import new_folder_path
from basketweave.queries import sql
from basketweave.queries.datasets import (
    ID_COLUMNS,
    POSTS,
    RECEIPTS,
    RECORDS,
    export_dataset,
    export_dated_receipts,
    itemset,
    format_itemsets,
    read_dataset,
)
from basketweave.sources import text
from basketweave.sources.tables import read_table, create_small_dataframe

_log = logging.getLogger(__name__)
_ARCHIVE_PATHS = (
    "receipts/2025-03-*",
    "receipts/{2025-0[4-6]-??,undated}",
    "receipts/*/*",
)


def mine_basket_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main file mining job on receipts, for up to three items at 0.2% minimum support."""
    source = export_dataset(spark, data_dir, RECEIPTS)
    output = mine_files(
        spark, source, new_folder_path(spark, "mined"), min_support=0.002, max_len=3
    )
    return format_itemsets(text.read_itemsets(spark, output.itemsets))


MINE_BASKET_FILES_SQL = f"""
WITH RECURSIVE {sql.RECEIPTS}, {sql.mined(sql.share(0.002), 3)}
{sql.FREQUENT_ITEMSETS}
"""


def mine_matching_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine each glob of a date-partitioned archive, with support relative to its basket count.

    A glob that matches no files is logged and skipped; the remaining globs still run.
    """
    archive = export_dated_receipts(spark, data_dir)
    schema = "input_path string, itemset string, support long, n_baskets long"
    results = create_small_dataframe(spark, [], schema)
    for path in _ARCHIVE_PATHS:
        target = new_folder_path(spark, "mined")
        try:
            output = mine_files(
                spark, f"{archive}/{path}", target, min_support=0.005, max_len=3
            )
        except FileNotFoundError as exc:
            _log.warning("%s", exc)
            continue
        columns = lit(path), itemset(), "support", lit(output.n_baskets)
        results = results.union(
            text.read_itemsets(spark, output.itemsets).select(*columns)
        )
    return results


MINE_MATCHING_FILES_SQL = f"""
WITH RECURSIVE matched AS (
    SELECT '{_ARCHIVE_PATHS[0]}' AS input_path, * FROM basket_lines
    WHERE sold_at >= '2025-03-01' AND sold_at < '2025-04-01'
    UNION ALL SELECT '{_ARCHIVE_PATHS[1]}', * FROM basket_lines
    WHERE sold_at >= '2025-04-01' AND sold_at < '2025-07-01' OR sold_at IS NULL
    UNION ALL SELECT '{_ARCHIVE_PATHS[2]}', * FROM basket_lines
), {sql.baskets("matched", "line_id")}, {sql.mined(sql.share(0.005), 3, by="input_path")}
SELECT grp AS input_path, itemset, support, n AS n_baskets FROM frequent
"""


def mine_dense_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the dense inspection records and return the raw output lines with their positions."""
    source = export_dataset(spark, data_dir, RECORDS)
    output = mine_files(
        spark, source, new_folder_path(spark, "mined"), min_support=0.1, max_len=3
    )
    return text.read_numbered_lines(spark, output.itemsets)


MINE_DENSE_FILES_SQL = f"""
WITH RECURSIVE {sql.RECORDS}, {sql.mined(sql.share(0.1), 3)}
SELECT row_number() OVER (ORDER BY key) AS pos, key || ' : ' || chr(9) || support AS line
FROM (SELECT '[' || array_to_string(items, ', ') || ']' AS key, support FROM frequent)
"""


def count_basket_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions in a directory, including blank lines, for use as ``data_size``."""
    return count_baskets(
        text.read_baskets(spark, export_dataset(spark, data_dir, RECEIPTS))
    )


COUNT_BASKET_FILES_SQL = "SELECT count(*) AS n_baskets FROM basket_lines"


def count_items_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the counting job, which ranks the frequent items for later mining."""
    output = MiningOutput(new_folder_path(spark, "counted"))
    source = export_dataset(spark, data_dir, RECEIPTS)
    n_lines = count_files(spark, source, output.folder, Threshold(0.002))
    ranked = rank_items(text.read_item_counts(spark, output.ranked))
    return ranked.selectExpr(
        "item", "support AS occurrences", "rank", f"{n_lines}L AS n_lines"
    )


COUNT_ITEMS_FILES_SQL = f"""
WITH basket AS (SELECT line_id AS tid, {sql.tokens()} AS items FROM basket_lines),
{sql.ranked(sql.share(0.002))}
SELECT item, support AS occurrences, rank, n AS n_lines FROM ranked
"""


def mine_groups_from_saved_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine tag itemsets from saved item ranks, split across 10,000 item groups."""
    posts = read_dataset(spark, data_dir, POSTS)
    threshold = Threshold(0.00005, min_count=2)
    output = MiningOutput(new_folder_path(spark, "groups"))
    text.write_ranked_items(find_frequent_items(posts, threshold), output.ranked)
    patterns = mine_from_ranks(
        posts, output.ranked, output.itemsets, threshold, max_len=3
    )
    return patterns.select(itemset(), "support", "gid")


MINE_GROUPS_FROM_SAVED_RANKS_SQL = f"""
WITH RECURSIVE {sql.POSTS}, {sql.mined(sql.share(0.00005, 2), 3)},
{sql.ranked(sql.share(0.00005, 2))}, {sql.grouped(10_000)}
SELECT itemset, part.support, max(gid) AS gid
FROM (SELECT *, unnest(items) AS item FROM frequent) part JOIN grouped USING (item) GROUP BY ALL
"""


def mine_files_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine files of tagged posts and build an inverted index of frequent patterns by tag."""
    source = export_dataset(spark, data_dir, POSTS)
    target = new_folder_path(spark, "mined")
    output = mine_files(
        spark, source, target, min_support=0.003, max_len=3, by_item=True
    )
    return text.read_item_index(spark, output.by_item).select(
        "item",
        length("patterns").alias("n_patterns"),
        format_index_entries("patterns").alias("entries"),
    )


MINE_FILES_BY_ITEM_SQL = f"""
WITH RECURSIVE {sql.POSTS}, {sql.mined(sql.share(0.003), 3)}
{sql.index_entries("frequent")}
"""


def run_mining_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the queued mining requests and report the outcome of each."""
    datasets = {name: read_dataset(spark, data_dir, name) for name in ID_COLUMNS}
    requests = read_table(spark, data_dir, "mining_requests")
    return run_requests(requests, datasets, new_folder_path(spark, "requests")).drop(
        "reason"
    )


RUN_MINING_REQUESTS_SQL = f"""
WITH RECURSIVE line AS (
    SELECT 'basket_lines' AS dataset, line_id AS id, line FROM basket_lines
    UNION ALL SELECT 'trait_lines', record_id, line FROM trait_lines
    UNION ALL SELECT 'tag_lines', post_id, line FROM tag_lines
), accepted AS (
    SELECT *, coalesce(n_lines, 0) AS n_baskets,
           greatest(ceil(min_support * coalesce(data_size, n_baskets)), 1)::BIGINT AS min_count
    FROM mining_requests
    LEFT JOIN (SELECT dataset, count(*) AS n_lines FROM line GROUP BY ALL) USING (dataset)
    WHERE dataset IN ('basket_lines', 'trait_lines', 'tag_lines') AND max_len IS NOT NULL
      AND min_support > 0 AND min_support <= 1 AND coalesce(data_size, 1) > 0
), {sql.baskets("line JOIN accepted USING (dataset)", "id")},
{sql.mined("grp.min_count", "grp.max_len", by="struct_pack(request_id, min_count, max_len)")},
done AS (
    SELECT request_id, n_baskets, min_count, count(support) AS n_itemsets,
           coalesce(sum(support), 0)::BIGINT AS support_sum
    FROM accepted LEFT JOIN frequent ON grp.request_id = request_id AND n_items <= max_len
    GROUP BY ALL
)
SELECT request_id, if(n_baskets IS NULL, 'rejected', 'done') AS status,
       n_baskets, min_count, n_itemsets, support_sum
FROM mining_requests LEFT JOIN done USING (request_id)
"""


def resume_stopped_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a job after its item counts and pairs are saved, then resume it to completion."""
    source = export_dataset(spark, data_dir, RECEIPTS)
    job_dir = new_folder_path(spark, "resumable")

    def create_job() -> ResumableMiningJob:
        return ResumableMiningJob(spark, source, job_dir, Threshold(0.003), max_len=4)

    create_job().advance(length=2)
    resumed_job = create_job()
    resumed_job.finish()
    return format_itemsets(resumed_job.itemsets())


RESUME_STOPPED_MINING_SQL = f"""
WITH RECURSIVE {sql.RECEIPTS}, {sql.mined(sql.share(0.003), 4)}
{sql.FREQUENT_ITEMSETS}
"""


def replace_mining_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun with an explicit ``data_size``, retrying in overwrite mode when the output exists."""
    source = export_dataset(spark, data_dir, RECORDS)
    target = new_folder_path(spark, "mined")
    mine_files(spark, source, target, min_support=0.1, max_len=3, by_item=True)

    half_count = max(1, (read_table(spark, data_dir, RECORDS).count() + 1) // 2)
    rerun_options = {"min_support": 0.5, "max_len": 2, "data_size": half_count}
    try:
        output = mine_files(spark, source, target, **rerun_options)
    except FileExistsError:
        output = mine_files(spark, source, target, **rerun_options, mode="overwrite")

    items = text.read_item_counts(spark, output.items)
    itemsets = text.read_itemsets(spark, output.itemsets)
    return items.selectExpr(
        "'items' AS folder", "item AS itemset", "support"
    ).unionByName(
        itemsets.select(lit("itemsets").alias("folder"), itemset(), "support")
    )


REPLACE_MINING_OUTPUT_SQL = f"""
WITH RECURSIVE {sql.RECORDS}, {sql.mined("0.5 * ((n + 1) // 2)", 2)}
SELECT 'items' AS folder, itemset, support FROM frequent WHERE n_items = 1
UNION ALL SELECT 'itemsets', itemset, support FROM frequent
"""
