"""Batch processing of queued mining requests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit

from basketweave.jobs.output import publishing, split_valid_invalid
from basketweave.operators.search import search
from basketweave.operators.vocabulary import count_items, build_vocabulary_from_counts
from basketweave.plans.concurrency import run_concurrently
from basketweave.plans.joins import lookup_join, union_all
from basketweave.plans.measured import checkpoint, checkpoint_and_measure
from basketweave.sources import text
from basketweave.sources.files import Location

_COUNT_COLUMNS = ("n_baskets", "min_count", "n_itemsets", "support_sum")


def run_requests(
    requests: DataFrame, datasets: Mapping[str, DataFrame], target: str
) -> DataFrame:
    """Mine itemsets for each valid ``request_id, dataset, min_support, data_size, max_len`` row.

    Itemsets are written to ``<dataset>/request_id=<id>/`` under ``target``. The ``outcomes/``
    table, which is also returned, contains each request's ``status`` and either its rejection
    ``reason`` or ``n_baskets, min_count, n_itemsets, support_sum``.
    """
    spark = requests.sparkSession
    with publishing(Location(spark, target)) as staging:
        valid, invalid = split_valid_invalid(
            checkpoint(requests), _request_checks(datasets)
        )
        null_count_exprs = (f"bigint(NULL) AS {name}" for name in _COUNT_COLUMNS)
        rejected = invalid.selectExpr(
            "request_id", "'rejected' AS status", "reason", *null_count_exprs
        )
        dataset_names = sorted(
            name for (name,) in valid.select("dataset").distinct().collect()
        )
        mining_tasks = (
            partial(
                _run_dataset_requests,
                valid.where(col("dataset") == name),
                datasets[name],
                staging / name,
            )
            for name in dataset_names
        )
        outcomes = union_all([rejected, *run_concurrently(spark, *mining_tasks)])
        outcomes.write.parquet((staging / "outcomes").path)
    return spark.read.parquet((Location(spark, target) / "outcomes").path)


def _request_checks(dataset_names: Iterable[str]) -> dict[str, Column]:
    support_in_range = "min_support > 0 AND min_support <= 1"
    return {
        "unknown dataset": ~coalesce(col("dataset").isin(*dataset_names), lit(False)),
        "min_support is not in (0, 1]": expr(f"({support_in_range}) IS NOT TRUE"),
        "max_len is missing": expr("max_len IS NULL"),
        "data_size is not positive": expr("data_size <= 0"),
    }


def _run_dataset_requests(
    requests: DataFrame, baskets: DataFrame, folder: Location
) -> DataFrame:
    """Process all requests for one dataset with a single search.

    Each itemset length is mined at the lowest threshold among the requests that include it.
    """
    counts = count_items(baskets)
    n_baskets = counts.metrics["n_baskets"]
    resolved_requests = checkpoint_and_measure(
        requests.selectExpr(
            "request_id",
            "max_len",
            f"greatest(ceil(min_support * coalesce(data_size, {n_baskets})), 1) AS min_count",
        )
    )
    min_count_by_max_len = dict(
        resolved_requests.frame.groupBy("max_len").agg(F.min("min_count")).collect()
    )

    def prune_level(length: int, level: DataFrame) -> DataFrame:
        min_count = min(
            count
            for max_len, count in min_count_by_max_len.items()
            if max_len >= length
        )
        return level.where(f"support >= {min_count}")

    encoded_baskets = build_vocabulary_from_counts(
        counts, n_baskets, min(min_count_by_max_len.values())
    ).encode(baskets)
    itemsets = search(
        encoded_baskets, max(min_count_by_max_len), refine=prune_level
    ).itemsets
    matched_itemsets = _match_itemsets_to_requests(
        itemsets, resolved_requests.frame, encoded_baskets.widest, n_baskets
    )
    results = checkpoint_and_measure(
        matched_itemsets.select("request_id", "items", "support")
    )
    text.write_itemsets(results, folder.path, by=["request_id"])

    totals = results.gathered.groupBy("request_id").agg(
        expr("count(*) AS n_itemsets"), expr("sum(support) AS support_sum")
    )
    outcomes = lookup_join(resolved_requests.frame, totals, ["request_id"], "left")
    # A partitioned write skips requests with no rows, so create their folders explicitly.
    for outcome in outcomes.where("n_itemsets IS NULL").toLocalIterator():
        (folder / f"request_id={outcome['request_id']}").make_folder()
    return outcomes.fillna(0).selectExpr(
        "request_id",
        "'done' AS status",
        "string(NULL) AS reason",
        f"{n_baskets}L AS n_baskets",
        "min_count",
        "n_itemsets",
        "support_sum",
    )


def _match_itemsets_to_requests(
    itemsets: DataFrame, requests: DataFrame, max_basket_size: int, n_baskets: int
) -> DataFrame:
    """Join each itemset to every request whose ``max_len`` and ``min_count`` it satisfies.

    The join keys are the itemset length and the bit length of the count, so a request is never
    compared with an itemset that has less than half the requested support.
    """
    feasible_requests = requests.where(
        f"least(max_len, {max_basket_size}) > 0 AND min_count <= {n_baskets}"
    )
    itemset_lengths = expr(f"sequence(1, least(max_len, {max_basket_size}))")
    bit_lengths = expr(f"sequence(length(bin(min_count)), {n_baskets.bit_length()})")
    keyed_requests = feasible_requests.withColumn(
        "n_items", explode(itemset_lengths)
    ).withColumn("digits", explode(bit_lengths))
    keyed_itemsets = itemsets.selectExpr(
        "*", "size(items) AS n_items", "length(bin(support)) AS digits"
    )
    return lookup_join(keyed_itemsets, keyed_requests, ["n_items", "digits"]).where(
        "support >= min_count"
    )
