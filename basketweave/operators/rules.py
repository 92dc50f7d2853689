"""Generate association rules, evaluate them on holdout data and use them for recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from basketweave.operators.combinations import explode_subsets
from basketweave.operators.containment import SetIndex
from basketweave.operators.mining import mine
from basketweave.operators.search import MiningResult
from basketweave.operators.threshold import Threshold
from basketweave.plans.joins import lookup_join
from basketweave.plans.measured import checkpoint_and_measure
from basketweave.plans.ranking import top_n_per_group


def association_rules(
    itemsets: DataFrame, n_baskets: int, min_confidence: float, sums: Sequence[str] = ()
) -> DataFrame:
    """Generate single-consequent rules, as ``antecedent, consequent, support, confidence, lift``.

    ``itemsets`` must be a complete mining result over ``n_baskets`` baskets. Each ``sums`` column
    is returned for the full rule and, prefixed with ``antecedent_``, for the antecedent.
    """
    itemset_table = checkpoint_and_measure(itemsets.select("items", "support", *sums))
    candidate_rules = (
        itemset_table.frame.where("size(items) > 1")
        .selectExpr("*", "explode(items) AS consequent")
        .selectExpr(
            "array_remove(items, consequent) AS antecedent",
            "consequent",
            "support",
            *sums,
        )
    )
    antecedent_exprs = [f"{name} AS antecedent_{name}" for name in ("support", *sums)]
    antecedents = itemset_table.select("items AS antecedent", *antecedent_exprs)
    consequents = itemset_table.where("size(items) = 1").select(
        "items[0] AS consequent", "support AS held"
    )
    confident_rules = (
        lookup_join(candidate_rules, antecedents, ["antecedent"])
        .withColumn("confidence", expr("support / antecedent_support"))
        .where(col("confidence") >= min_confidence)
    )
    return lookup_join(confident_rules, consequents, ["consequent"]).selectExpr(
        "antecedent",
        "consequent",
        "support",
        "confidence",
        f"confidence * {n_baskets} / held AS lift",
        *sums,
        *(f"antecedent_{name}" for name in sums),
    )


def productive_rules(
    itemsets: DataFrame, n_baskets: int, min_confidence: float, min_improvement: float
) -> DataFrame:
    """Return the :func:`association_rules` that meet ``min_improvement`` (Bayardo et al., 1999).

    Adds ``improvement``: the rule's confidence minus the highest confidence for the same consequent
    over all proper subsets of its antecedent, including the empty set. Most high-confidence rules
    are redundant extensions of a shorter rule, and are dropped.
    """
    all_rules = checkpoint_and_measure(
        association_rules(itemsets, n_baskets, min_confidence=0),
        longest="coalesce(max(size(antecedent)), 1)",
    )
    max_antecedent_len = all_rules.metrics["longest"]
    confident_rules = all_rules.frame.where(col("confidence") >= min_confidence)
    subsets = explode_subsets(
        confident_rules.withColumn("codes", col("antecedent")),
        1,
        max_antecedent_len,
        max_antecedent_len,
    )
    subrules = all_rules.select(
        "antecedent AS subset", "consequent", "confidence AS rival"
    )
    max_subrule_confidence = "max(rival) FILTER (WHERE subset != antecedent)"
    return (
        lookup_join(subsets, subrules, ["subset", "consequent"])
        .groupBy(*confident_rules.columns)
        .agg(
            expr(
                f"confidence - greatest({max_subrule_confidence}, confidence / lift) AS improvement"
            )
        )
        .where(F.round("improvement", 12) >= min_improvement)
    )


def generate_rules_from_splits(
    itemsets: DataFrame, min_confidence: float, by: Sequence[str] = ()
) -> DataFrame:
    """Generate rules with any number of items per side from a possibly incomplete itemset table.

    An itemset is split wherever both the antecedent and consequent are present with at least its
    support. Subsets are found by a containment join, so the cost of a long itemset depends on the
    subsets present in the input rather than on all possible splits.
    Returns ``antecedent, consequent, support, confidence, consequent_support``.
    """
    index = SetIndex(
        itemsets.selectExpr(
            *by, "items AS codes", "items AS antecedent", "support AS held"
        ),
        by,
    )
    supersets = index.sets.frame.where("size(codes) > 1").selectExpr(
        *by, "codes", "held AS support"
    )
    candidate_rules = (
        index.matches(supersets, index.sets.metrics["longest"])
        .where("size(antecedent) < size(codes) AND held >= support")
        .selectExpr(
            *by,
            "antecedent",
            "array_except(codes, antecedent) AS consequent",
            "support",
            "try_divide(support, held) AS confidence",
        )
        .where(col("confidence") >= min_confidence)
    )
    consequents = index.sets.select(
        *by, "codes AS consequent", "held AS consequent_support"
    )
    return lookup_join(candidate_rules, consequents, [*by, "consequent"]).where(
        "consequent_support >= support"
    )


def evaluate_rules_on_holdout(
    baskets: DataFrame,
    is_test: Column,
    threshold: Threshold,
    max_len: int,
    min_confidence: float,
) -> DataFrame:
    """Mine rules on rows where ``is_test`` is false, and evaluate them where it is true.

    Test baskets are included in the search with weight 0, so they are counted in the same pass
    without affecting the mined rules. Adds ``test_matches, test_hits, test_confidence``.
    """
    flagged_baskets = baskets.where(is_test.isNotNull()).withColumns(
        {"trained": (~is_test).cast("int"), "tested": is_test.cast("int")}
    )
    mined = mine(flagged_baskets, threshold, max_len, weight="trained", sums=["tested"])
    n_train_baskets = mined.vocabulary.n_baskets
    rules = association_rules(
        mined.itemsets, n_train_baskets, min_confidence, sums=["tested"]
    )
    return rules.selectExpr(
        "* EXCEPT (tested, antecedent_tested)",
        "antecedent_tested AS test_matches",
        "tested AS test_hits",
        "try_divide(tested, antecedent_tested) AS test_confidence",
    )


def recommend(
    mined: MiningResult,
    min_confidence: float,
    count: int,
    baskets: DataFrame | None = None,
) -> DataFrame:
    """Recommend up to ``count`` items not yet in each basket: ``basket_id, item, confidence, rank``.

    Each item is scored by the highest confidence among the matching rules that recommend it.
    ``baskets`` defaults to the mined baskets.
    """
    vocabulary = mined.vocabulary
    encoded_baskets = (
        mined.baskets if baskets is None else vocabulary.for_lookup.encode(baskets)
    )
    rules = association_rules(
        mined.coded.withColumnRenamed("codes", "items"),
        vocabulary.n_baskets,
        min_confidence,
    )
    candidates = (
        SetIndex(
            rules.selectExpr("antecedent AS codes", "consequent AS code", "confidence")
        )
        .matches(encoded_baskets.without_copies.frame, encoded_baskets.widest)
        .where("NOT array_contains(codes, code)")
        .groupBy("basket_id", "code")
        .agg(expr("max(confidence) AS confidence"))
    )
    decoded_candidates = lookup_join(
        candidates, vocabulary.table.select("code", "item"), ["code"]
    )
    top_items = top_n_per_group(
        decoded_candidates, count, [desc("confidence"), "item"], by=["basket_id"]
    )
    return encoded_baskets.for_all_copies(
        top_items.select("basket_id", "item", "confidence", "rank")
    )
