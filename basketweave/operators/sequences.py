"""Sequential pattern mining over timestamped baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, struct

from basketweave.operators.combinations import (
    item_array_sql,
    filter_by_itemsets,
    item_columns,
)
from basketweave.operators.threshold import Threshold
from basketweave.operators.vocabulary import (
    EncodedBaskets,
    Vocabulary,
    build_vocabulary,
)
from basketweave.plans.joins import lookup_join, union_all
from basketweave.plans.limits import (
    BASKET_COMBINATIONS,
    parallelism,
    estimate_partitions,
)
from basketweave.plans.measured import MeasuredFrame, checkpoint_and_measure


def mine_frequent_sequences(
    baskets: DataFrame,
    owner_col: str,
    time_col: str,
    threshold: Threshold,
    max_len: int,
) -> DataFrame:
    """Return the frequent sequences of 2 to ``max_len`` items as ``path, support``.

    An owner supports a sequence if its items appear in order in baskets with strictly increasing
    times. Gaps are unconstrained and items may repeat. Rows with a null owner or time are ignored.

    An owner's full history is never collected into one row. Whether a prefix can be extended
    depends only on its earliest end time and each item's last occurrence, so each owner is
    summarised as one entry per frequent item, regardless of the number of baskets.
    """
    if max_len < 2:
        raise ValueError(f"max_len must be at least 2, not {max_len}")
    valid_baskets = baskets.select(
        col(owner_col).alias("owner"), col(time_col).alias("time"), "items"
    ).dropna(subset=["owner", "time"])
    min_count = threshold.count(valid_baskets.select("owner").distinct().count())
    # An item's basket count is an upper bound on its owner count, so it is safe to prune on.
    vocabulary = build_vocabulary(valid_baskets, Threshold(min_count=min_count))
    encoded = vocabulary.encode(valid_baskets, keep=["owner", "time"])
    summaries = checkpoint_and_measure(
        encoded.frame.selectExpr("owner", "time", "explode(codes) AS item")
        .groupBy("owner", "item")
        .agg(expr("min(time) AS first"), expr("max(time) AS last"))
        .repartition(
            estimate_partitions(baskets.sparkSession, encoded.table.bytes), "owner"
        )
        .groupBy("owner")
        .agg(
            expr("collect_list(struct(item AS item_1, first AS ended)) AS prefixes"),
            expr("collect_list(struct(item, last)) AS last_times"),
        ),
        widest="coalesce(max(size(last_times)), 0)",
    )

    levels: list[MeasuredFrame] = []
    prefixes = _split_skewed_owners(summaries).selectExpr(
        "last_times", "inline(prefixes)"
    )
    owner_prefixes: DataFrame | MeasuredFrame = summaries.select("owner", "prefixes")
    for length in range(2, max_len + 1):
        item_cols = item_columns(length)
        candidates = prefixes.selectExpr(
            "*", f"inline(last_times) AS ({item_cols[-1]}, last)"
        )
        matches = candidates.where("last > ended")
        if levels:
            matches = filter_by_itemsets(matches, item_cols[1:], levels[-1])
        frequent = matches.groupBy(*item_cols).count().where(f"count >= {min_count}")
        levels.append(
            checkpoint_and_measure(
                frequent.selectExpr("*", f"{item_array_sql(length)} AS codes")
            )
        )
        if length == max_len or levels[-1].rows == 0:
            break
        end_times = _find_earliest_end_times(
            encoded, owner_prefixes, levels[-1], length
        )
        prefixes = lookup_join(
            end_times, summaries.select("owner", "last_times"), ["owner"]
        )
        prefixes_agg = collect_list(struct(*item_cols, "ended"))
        owner_prefixes = end_times.groupBy("owner").agg(prefixes_agg.alias("prefixes"))
    return union_all(
        _decode_sequences(level.frame, length, vocabulary)
        for length, level in enumerate(levels, start=2)
    )


def _split_skewed_owners(summaries: MeasuredFrame) -> DataFrame:
    """Split the prefixes of owners with too many pairs into chunks and repartition the chunks."""
    spark = summaries.frame.sparkSession
    summaries_df = summaries.frame
    max_pairs = BASKET_COMBINATIONS.of(spark)
    if summaries.metrics["widest"] ** 2 <= max_pairs:
        return summaries_df
    chunk_size_sql = f"int(greatest(1, {max_pairs} div size(last_times)))"
    is_skewed = expr(f"size(prefixes) > {chunk_size_sql}")
    chunks = (
        summaries_df.where(is_skewed)
        .withColumn(
            "first", expr(f"explode(sequence(1, size(prefixes), {chunk_size_sql}))")
        )
        .withColumn("prefixes", expr(f"slice(prefixes, first, {chunk_size_sql})"))
        .repartition(parallelism(spark), "owner", "first")
    )
    return summaries_df.where(~is_skewed).unionByName(chunks.drop("first"))


def _find_earliest_end_times(
    baskets: EncodedBaskets,
    owner_prefixes: DataFrame | MeasuredFrame,
    frequent: MeasuredFrame,
    length: int,
) -> DataFrame:
    """Return the earliest end time per owner and frequent sequence, given the prefix end times."""
    item_cols = item_columns(length)
    extensions = (
        lookup_join(baskets.table, owner_prefixes, ["owner"])
        .selectExpr("owner", "time", "codes", "inline(prefixes)")
        .where("time > ended")
        .selectExpr("*", f"explode(codes) AS {item_cols[-1]}")
    )
    matches = filter_by_itemsets(extensions, item_cols, frequent)
    return matches.groupBy("owner", *item_cols).agg(expr("min(time) AS ended"))


def _decode_sequences(
    level: DataFrame, length: int, vocabulary: Vocabulary
) -> DataFrame:
    for item_col in item_columns(length):
        item_lookup = vocabulary.table.select(f"code AS {item_col}", "item")
        level = (
            lookup_join(level, item_lookup, [item_col])
            .drop(item_col)
            .withColumnRenamed("item", item_col)
        )
    return level.selectExpr(f"{item_array_sql(length)} AS path", "count AS support")
