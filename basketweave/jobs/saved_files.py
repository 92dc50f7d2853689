"""Jobs that process raw output lines of earlier runs. ``lines`` has ``run_id``, ``line`` and an id.

Each job writes a new folder, with the malformed lines in ``quarantine/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull

from basketweave.functions.formats import parse_count, parse_pattern
from basketweave.jobs.output import publishing, quarantine
from basketweave.operators.items import rank_items
from basketweave.operators.patterns import (
    build_item_index,
    filter_by_length,
    merge_itemsets,
)
from basketweave.plans.measured import checkpoint, checkpoint_and_measure
from basketweave.sources import text
from basketweave.sources.files import Location


def parse_saved_patterns(lines: DataFrame) -> DataFrame:
    """Each run's itemsets with their largest count, skipping malformed lines."""
    return _merged(_parse_patterns(lines).where("support IS NOT NULL")).drop("n_rows")


def merge_pattern_lines(lines: DataFrame, target: str) -> DataFrame:
    """Deduplicate each run's itemsets and write them to ``itemsets/run_id=<id>/``.

    Returns ``run_id, items, support, n_rows``.
    """
    with publishing(Location(lines.sparkSession, target)) as staging:
        merged = checkpoint_and_measure(
            _merged(_quarantine_malformed(_parse_patterns(lines), staging))
        )
        text.write_itemsets(merged, (staging / "itemsets").path, by=["run_id"])
    return merged.frame


def index_pattern_lines(lines: DataFrame, target: str) -> DataFrame:
    """Write each run's inverted index, one line per item, to ``by_item/run_id=<id>/``.

    Returns ``run_id, item, patterns``.
    """
    with publishing(Location(lines.sparkSession, target)) as staging:
        merged = _merged(_quarantine_malformed(_parse_patterns(lines), staging))
        index = checkpoint_and_measure(build_item_index(merged, by=["run_id"]))
        text.write_item_index(index, (staging / "by_item").path, by=["run_id"])
    return index.frame


def load_pattern_lines(lines: DataFrame, target: str, max_len: int) -> DataFrame:
    """Write patterns of at most ``max_len`` items to ``patterns/`` as Parquet, keeping duplicates.

    Returns every row with ``items, support`` and a ``status``: kept, too_long or invalid. ``line``
    is retained only for invalid rows.
    """
    with publishing(Location(lines.sparkSession, target)) as staging:
        parsed = _parse_patterns(lines)
        filtered_patterns = filter_by_length(
            _quarantine_malformed(parsed, staging), max_len
        )
        filtered_patterns.drop("line").write.parquet((staging / "patterns").path)
    return parsed.selectExpr(
        "*",
        f"CASE WHEN support IS NULL THEN 'invalid' WHEN size(items) > {max_len} THEN 'too_long' "
        "ELSE 'kept' END AS status",
    )


def rank_count_lines(lines: DataFrame, target: str) -> DataFrame:
    """Rebuild each run's item ranking in ``ranked/`` from tab- or space-delimited count lines.

    Returns ``run_id, item, support, rank``. Duplicate items keep their maximum support.
    """
    folder = Location(lines.sparkSession, target)
    with publishing(folder) as staging:
        parsed = _quarantine_malformed(
            checkpoint(lines.withColumns(parse_count("line"))), staging
        )
        counts = parsed.groupBy("run_id", "item").agg(expr("max(support) AS support"))
        rank_items(counts, by=["run_id"]).write.parquet((staging / "ranked").path)
    return lines.sparkSession.read.parquet((folder / "ranked").path)


def _parse_patterns(lines: DataFrame) -> DataFrame:
    # Checkpoint so that downstream filters on the parsed columns do not re-parse each line.
    # The raw text is only needed for malformed lines.
    parsed = lines.withColumns(parse_pattern("line"))
    return checkpoint(
        parsed.withColumn("line", expr("if(support IS NULL, line, NULL)"))
    )


def _quarantine_malformed(parsed: DataFrame, folder: Location) -> DataFrame:
    parse_failed = isnull("support")
    checks = {
        "line is null": parse_failed & isnull("line"),
        "line is malformed": parse_failed,
    }
    return quarantine(parsed, checks, folder)


def _merged(parsed: DataFrame) -> DataFrame:
    return merge_itemsets(parsed, by=["run_id"])
