"""Queries over the output files of previous mining runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketweave.functions.formats import format_index_entries
from basketweave.functions.items import length, format_items
from basketweave.jobs import saved_files
from basketweave.operators import saved_runs
from basketweave.plans.workspace import new_folder_path
from basketweave.queries import sql
from basketweave.queries.datasets import itemset, n_items
from basketweave.sources.tables import read_table

_PATTERNS_CTE = r"""parsed AS (
    SELECT pattern_line_id, run_id,
           list_sort(list_distinct(string_split(line[2:strpos(line, chr(9)) - 5], ', '))) AS items,
           array_to_string(items, ' ') AS itemset,
           try_cast(split_part(line, chr(9), 2) AS BIGINT) AS support
    FROM pattern_lines
    WHERE regexp_full_match(line, '\[[^ \t\n\r\f]+(, [^ \t\n\r\f]+)*\] : \t[0-9]{1,18}')
), pattern AS (
    SELECT run_id, items, itemset, max(support) AS support, count(*) AS n_lines
    FROM parsed GROUP BY ALL
)"""


def _read_pattern_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pattern_lines", spread_by="pattern_line_id")


def _read_patterns_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    patterns = saved_files.parse_saved_patterns(_read_pattern_lines(spark, data_dir))
    return patterns, read_table(spark, data_dir, "past_runs")


def merge_pattern_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw pattern lines by run and itemset, keeping the maximum support."""
    lines = _read_pattern_lines(spark, data_dir)
    merged = saved_files.merge_pattern_lines(lines, new_folder_path(spark, "merged"))
    return merged.select(
        "run_id", itemset(), "support", merged["n_rows"].alias("n_lines")
    )


MERGE_PATTERN_FILES_SQL = (
    f"WITH {_PATTERNS_CTE} SELECT run_id, itemset, support, n_lines FROM pattern"
)


def index_pattern_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each run and item to its patterns, sorted by descending support."""
    lines = _read_pattern_lines(spark, data_dir)
    return saved_files.index_pattern_lines(
        lines, new_folder_path(spark, "indexed")
    ).select(
        "run_id",
        "item",
        length("patterns").alias("n_patterns"),
        format_index_entries("patterns").alias("entries"),
    )


INDEX_PATTERN_FILES_SQL = (
    f"WITH {_PATTERNS_CTE} {sql.index_entries('pattern', by='run_id,')}"
)


def load_pattern_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load patterns of up to two items into a typed table and report each input line's status."""
    lines = _read_pattern_lines(spark, data_dir)
    loaded = saved_files.load_pattern_lines(
        lines, new_folder_path(spark, "loaded"), max_len=2
    )
    return loaded.select(
        "pattern_line_id", "run_id", "status", itemset(), n_items(), "support"
    )


LOAD_PATTERN_LINES_SQL = f"""
WITH {_PATTERNS_CTE}
SELECT pattern_line_id, run_id,
       CASE WHEN items IS NULL THEN 'invalid' WHEN len(items) > 2 THEN 'too_long' ELSE 'kept' END
           AS status,
       itemset, len(items) AS n_items, support
FROM pattern_lines LEFT JOIN parsed USING (pattern_line_id, run_id)
"""


def rank_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each run's item ranking from count files in either supported format."""
    lines = read_table(spark, data_dir, "count_lines")
    return saved_files.rank_count_lines(lines, new_folder_path(spark, "ranked"))


RANK_SAVED_COUNTS_SQL = f"""
SELECT run_id, fields[1] AS item, max(try_cast(fields[2] AS BIGINT)) AS support,
       row_number() OVER (PARTITION BY run_id ORDER BY support DESC, item) AS rank
FROM (SELECT run_id, {sql.tokens()} AS fields FROM count_lines)
WHERE regexp_full_match(fields[2], '[0-9]{{1,18}}') GROUP BY run_id, item
"""


def audit_pattern_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or undercounted itemsets in saved results without reading the transactions."""
    patterns = saved_files.parse_saved_patterns(_read_pattern_lines(spark, data_dir))
    problems = saved_runs.audit_patterns(patterns)
    return problems.select("run_id", itemset(), "problem", "support", "least_support")


AUDIT_PATTERN_FILES_SQL = f"""
WITH {_PATTERNS_CTE}, expected AS (
    SELECT run_id, {sql.itemset_without("item")} AS itemset, max(support) AS least_support
    FROM (SELECT run_id, items, support, unnest(items) AS item FROM pattern WHERE len(items) > 1)
    GROUP BY ALL
)
SELECT run_id, itemset, if(support IS NULL, 'missing', 'too_low') AS problem, support, least_support
FROM expected LEFT JOIN pattern USING (run_id, itemset)
WHERE support IS NULL OR support < least_support
"""


def diff_consecutive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report patterns added, removed or retained between consecutive runs on the same dataset."""
    return saved_runs.diff_runs(*_read_patterns_and_runs(spark, data_dir)).select(
        "run_id", itemset(), "previous_run_id", "support", "previous_support", "status"
    )


DIFF_CONSECUTIVE_RUNS_SQL = f"""
WITH {_PATTERNS_CTE}, step AS (
    SELECT run_id,
           lag(run_id) OVER (PARTITION BY dataset ORDER BY started_at, run_id) AS previous_run_id
    FROM past_runs QUALIFY previous_run_id IS NOT NULL
), newer AS (
    SELECT step.*, itemset, support FROM step JOIN pattern USING (run_id)
), older AS (
    SELECT step.*, itemset, support AS previous_support
    FROM step JOIN pattern ON pattern.run_id = previous_run_id
)
SELECT run_id, itemset, previous_run_id, support, previous_support,
       CASE WHEN previous_support IS NULL THEN 'new' WHEN support IS NULL THEN 'gone'
            ELSE 'kept' END AS status
FROM newer FULL JOIN older USING (run_id, previous_run_id, itemset)
"""


def bound_supports_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lower and upper bounds on each itemset's support across all slices of a dataset."""
    bounds = saved_runs.compute_support_bounds(
        *_read_patterns_and_runs(spark, data_dir)
    )
    return bounds.select("dataset", itemset(), "n_runs", "support_low", "support_high")


BOUND_SUPPORTS_ACROSS_RUNS_SQL = f"""
WITH {_PATTERNS_CTE}, listed AS (
    SELECT DISTINCT dataset, itemset, len(items) AS n_items
    FROM pattern JOIN past_runs USING (run_id)
)
SELECT dataset, itemset, count(support) AS n_runs, sum(support)::BIGINT AS support_low,
       sum(coalesce(support, if(n_items > max_len, data_size,
                                ceil(min_support * data_size)::BIGINT - 1)))::BIGINT AS support_high
FROM listed JOIN past_runs USING (dataset) LEFT JOIN pattern USING (run_id, itemset) GROUP BY ALL
"""


def rules_from_saved_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate rules with consequents of any size using only saved pattern files."""
    rules = saved_runs.generate_rules_per_run(
        *_read_patterns_and_runs(spark, data_dir), min_confidence=0.5
    )
    return rules.withColumns(
        {side: format_items(side) for side in ("antecedent", "consequent")}
    )


RULES_FROM_SAVED_PATTERNS_SQL = f"""
WITH {_PATTERNS_CTE}, split AS (
    SELECT run_id, lhs.itemset AS antecedent, whole.support,
           list_filter(whole.items, lambda item: NOT list_contains(lhs.items, item)) AS items,
           whole.support / lhs.support AS confidence
    FROM pattern whole JOIN pattern lhs USING (run_id)
    WHERE list_has_all(whole.items, lhs.items) AND whole.support BETWEEN 1 AND lhs.support
)
SELECT run_id, antecedent, rhs.itemset AS consequent, split.support, confidence,
       confidence * data_size / rhs.support AS lift
FROM split JOIN pattern rhs USING (run_id, items) LEFT JOIN past_runs USING (run_id)
WHERE rhs.support >= split.support AND confidence >= 0.5
"""
