"""Analyze the saved results of previous runs without reading the source transactions.

``patterns`` has one row per ``run_id`` and ``items``, with ``support``. ``runs`` is the run log:
``run_id, dataset, started_at, min_support, data_size, max_len``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketweave.operators.condensed import with_max_superset_support
from basketweave.operators.rules import generate_rules_from_splits
from basketweave.plans.joins import lookup_join
from basketweave.plans.measured import checkpoint, checkpoint_and_measure
from basketweave.plans.ranking import rank_rows


def audit_patterns(patterns: DataFrame) -> DataFrame:
    """Return each run's missing or undercounted subsets: ``problem, support, least_support``."""
    return (
        with_max_superset_support(patterns, by=["run_id"])
        .where("support IS NULL OR support < superset_support")
        .selectExpr(
            "run_id",
            "items",
            "if(support IS NULL, 'missing', 'too_low') AS problem",
            "support",
            "superset_support AS least_support",
        )
    )


def diff_runs(patterns: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare consecutive runs per dataset, labeling each itemset ``new``, ``gone`` or ``kept``."""
    sort_columns = ["started_at", "run_id"]
    ranked_runs = checkpoint(
        rank_rows(runs.select("dataset", *sort_columns), sort_columns, by=["dataset"])
    )
    previous_runs = ranked_runs.selectExpr(
        "dataset", "rank + 1 AS rank", "run_id AS previous_run_id"
    )
    # A run appears in up to two comparisons: once as the current run and once as the previous run.
    run_pairs = lookup_join(ranked_runs, previous_runs, ["dataset", "rank"]).selectExpr(
        "run_id",
        "previous_run_id",
        "explode(array(run_id, previous_run_id)) AS listed_by",
    )
    return (
        lookup_join(
            patterns.withColumnRenamed("run_id", "listed_by"), run_pairs, ["listed_by"]
        )
        .groupBy("run_id", "items", "previous_run_id")
        .agg(
            expr("max(support) FILTER (WHERE listed_by = run_id) AS support"),
            expr(
                "max(support) FILTER (WHERE listed_by = previous_run_id) AS previous_support"
            ),
        )
        .selectExpr(
            "*",
            "CASE WHEN previous_support IS NULL THEN 'new' WHEN support IS NULL THEN 'gone' "
            "ELSE 'kept' END AS status",
        )
    )


def compute_support_bounds(patterns: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute bounds on each itemset's total support across runs on disjoint dataset partitions.

    If a run does not report an itemset, its support there is at most the run's minimum count minus
    one, or the run's basket count if the itemset is longer than ``max_len``. These bounds are
    summed over all runs per itemset length, then those of the reporting runs are subtracted. This
    avoids joining itemsets to the runs that did not report them.
    Returns ``dataset, items, n_runs, support_low, support_high``.
    """
    run_bounds = checkpoint_and_measure(
        runs.selectExpr(
            "run_id",
            "dataset",
            "max_len",
            "CAST(data_size AS DECIMAL(28)) AS unsearched",
            "CAST(ceil(min_support * data_size) - 1 AS DECIMAL(28)) AS unlisted",
        )
    )
    unreported_bound_expr = "sum(if(n_items > max_len, unsearched, unlisted))"
    reported_itemsets = checkpoint(
        lookup_join(
            patterns.selectExpr("*", "size(items) AS n_items"), run_bounds, ["run_id"]
        )
        .groupBy("dataset", "items", "n_items")
        .agg(
            expr("count(*) AS n_runs"),
            expr("sum(support) AS support_low"),
            expr(f"{unreported_bound_expr} AS unneeded"),
        )
    )
    bounds_by_max_len = run_bounds.frame.groupBy("dataset", "max_len").agg(
        expr("sum(unsearched) AS unsearched"), expr("sum(unlisted) AS unlisted")
    )
    total_bounds = (
        lookup_join(
            bounds_by_max_len,
            reported_itemsets.select("dataset", "n_items").distinct(),
            ["dataset"],
        )
        .groupBy("dataset", "n_items")
        .agg(expr(f"{unreported_bound_expr} AS allowed"))
    )
    return lookup_join(
        reported_itemsets, total_bounds, ["dataset", "n_items"]
    ).selectExpr(
        "dataset",
        "items",
        "n_runs",
        "support_low",
        "bigint(support_low + allowed - unneeded) AS support_high",
    )


def generate_rules_per_run(
    patterns: DataFrame, runs: DataFrame, min_confidence: float
) -> DataFrame:
    """Generate each run's rules, with consequents of any size. Lift is null for unlogged runs."""
    rules = generate_rules_from_splits(
        patterns.where("support > 0"), min_confidence, by=["run_id"]
    )
    return lookup_join(
        rules, runs.select("run_id", "data_size"), ["run_id"], "left"
    ).selectExpr(
        "run_id",
        "antecedent",
        "consequent",
        "support",
        "confidence",
        "confidence * data_size / consequent_support AS lift",
    )
