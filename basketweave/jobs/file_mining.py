"""Jobs that mine transaction files into result files, end to end or one stage at a time."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from basketweave.jobs.output import publishing
from basketweave.operators.items import group_id_for_rank
from basketweave.operators.mining import mine
from basketweave.operators.patterns import build_item_index, merge_itemsets
from basketweave.operators.search import search
from basketweave.operators.threshold import Threshold
from basketweave.operators.vocabulary import count_items, encode_from_counts
from basketweave.plans.concurrency import run_concurrently
from basketweave.plans.measured import checkpoint_and_measure
from basketweave.sources import text
from basketweave.sources.files import Location


@dataclass(frozen=True)
class MiningOutput:
    """The output paths of a mining job and the number of baskets mined."""

    folder: str
    n_baskets: int | None = None

    @property
    def items(self) -> str:
        """Path to the frequent items, sorted by item."""
        return f"{self.folder}/items"

    @property
    def ranked(self) -> str:
        """Path to the frequent items, sorted by rank."""
        return f"{self.folder}/ranked"

    @property
    def itemsets(self) -> str:
        """Path to the frequent itemsets."""
        return f"{self.folder}/itemsets"

    @property
    def by_item(self) -> str:
        """Path to the inverted index from items to itemsets."""
        return f"{self.folder}/by_item"


def validate_arguments(
    source: Location, target: Location, max_len: int | None = None
) -> None:
    """Raise if ``max_len`` is invalid, the input is missing, or the input and output overlap."""
    if max_len is not None and (not isinstance(max_len, int) or max_len < 0):
        raise ValueError(
            f"max_len must be a whole number from 0, or None, not {max_len!r}"
        )
    inputs = source.matches()
    if not inputs:
        raise FileNotFoundError(f"the input {source.path} does not exist")
    for match in inputs:
        if target.contains(match) or match.contains(target):
            raise ValueError(
                f"the input {match.path} and the output {target.path} overlap"
            )


def mine_files(
    spark: SparkSession,
    source: str,
    target: str,
    min_support: float | None,
    max_len: int | None = None,
    *,
    data_size: int | None = None,
    min_count: int = 1,
    by_item: bool = False,
    mode: str = "errorifexists",
    num_partitions: int | None = None,
) -> MiningOutput:
    """Mine a file, flat folder or glob of transactions, one per line, into an output folder.

    ``min_support``, ``min_count`` and ``data_size`` define the :class:`Threshold`. ``by_item`` adds
    the per-item index. The folder is published only after all writes succeed; see
    :func:`basketweave.jobs.output.publishing` for ``mode``.
    """
    threshold = Threshold(min_support, min_count, data_size)
    validate_arguments(Location(spark, source), Location(spark, target), max_len)
    with publishing(Location(spark, target), mode) as staging:
        output = MiningOutput(staging.path)
        result = mine(
            text.read_baskets(spark, source, num_partitions), threshold, max_len
        )
        itemsets = checkpoint_and_measure(result.itemsets)
        write_tasks = [
            partial(text.write_item_counts, result.vocabulary.table, output.items),
            partial(text.write_ranked_items, result.vocabulary.table, output.ranked),
            partial(text.write_itemsets, itemsets, output.itemsets),
        ]
        if by_item:
            index = build_item_index(itemsets.frame)
            write_tasks.append(partial(text.write_item_index, index, output.by_item))
        run_concurrently(spark, *write_tasks)
    return MiningOutput(target, result.vocabulary.n_baskets)


def count_files(
    spark: SparkSession,
    source: str,
    target: str,
    threshold: Threshold,
    mode: str = "errorifexists",
) -> int:
    """Count item *occurrences* in transaction files, and return the number of lines.

    Items that meet the threshold are written to ``items/``, then read back to build ``ranked/``.
    """
    validate_arguments(Location(spark, source), Location(spark, target))
    with publishing(Location(spark, target), mode) as staging:
        output = MiningOutput(staging.path)
        counts = count_items(text.read_baskets(spark, source), distinct=False)
        n_lines = counts.metrics["n_baskets"]
        frequent_items = counts.where(
            f"item IS NOT NULL AND support >= {threshold.count(n_lines)}"
        )
        text.write_item_counts(frequent_items, output.items)
        text.write_ranked_items(
            text.read_item_counts(spark, output.items), output.ranked
        )
    return n_lines


def mine_from_ranks(
    baskets: DataFrame,
    ranked_path: str,
    target: str,
    threshold: Threshold,
    max_len: int | None,
    n_groups: int = 10_000,
    mode: str = "errorifexists",
) -> DataFrame:
    """Mine itemsets over the items in a saved ranked list and write them to ``target``.

    The list determines which items are included and how they are grouped. Support is recomputed
    from the baskets, so the list may hold occurrence counts, as written by :func:`count_files`.
    Returns ``items, support`` and ``gid``, the group id of the itemset's last-ranked item.
    """
    spark = baskets.sparkSession
    validate_arguments(Location(spark, ranked_path), Location(spark, target), max_len)
    with publishing(Location(spark, target), mode) as staging:
        encoded_baskets = encode_from_counts(
            baskets, text.read_item_counts(spark, ranked_path), threshold
        )
        result = search(encoded_baskets, max_len, recount_items=True)
        group_id = group_id_for_rank(
            "codes[0]", encoded_baskets.vocabulary.table.rows, n_groups
        )
        patterns = checkpoint_and_measure(
            result.named.select("items", "support", group_id.alias("gid"))
        )
        text.write_itemsets(patterns, staging.path)
    return patterns.frame


def merge_files(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    by_item: bool = False,
    mode: str = "errorifexists",
) -> MiningOutput:
    """Deduplicate raw pattern files into ``itemsets/``, keeping each itemset's maximum support.

    ``by_item`` adds the per-item index. A malformed line fails the job; to quarantine such lines
    instead, use :mod:`basketweave.jobs.saved_files`.
    """
    validate_arguments(Location(spark, source), Location(spark, target))
    with publishing(Location(spark, target), mode) as staging:
        output = MiningOutput(staging.path)
        merged = checkpoint_and_measure(
            merge_itemsets(text.read_itemsets(spark, source))
        )
        text.write_itemsets(merged, output.itemsets)
        if by_item:
            text.write_item_index(build_item_index(merged.frame), output.by_item)
    return MiningOutput(target)
