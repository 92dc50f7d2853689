"""Item recommendations based on co-occurrence in historical baskets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr

from basketweave.operators.pairs import find_frequent_pairs
from basketweave.operators.threshold import Threshold
from basketweave.operators.vocabulary import EncodedBaskets, Vocabulary, encode_baskets
from basketweave.plans.joins import lookup_join
from basketweave.plans.limits import estimate_partitions
from basketweave.plans.measured import MeasuredFrame, checkpoint_and_measure
from basketweave.plans.ranking import top_n_per_group

# Smoothing pseudo-count added to each item's support to reduce the influence of rare items.
_PRIOR_BASKETS = 10
# Use the L2 norm within a basket: the strongest association dominates, but others still contribute.
_BASKET_SCORE_SQL = "sqrt(sum(pull * pull))"
# A purchase history spans many baskets, so use the mean pull to measure preference.
_HISTORY_SCORE_SQL = "2 * sum(pull) / greatest(n_known, 1)"

_COOCCURRENCE_THRESHOLD = Threshold(min_support=1e-4, min_count=3)

# Size of one (code, pull) candidate.
_CANDIDATE_BYTES = 16


@dataclass(frozen=True)
class CooccurrenceModel:
    """Item popularity and pairwise ``pull``: how much one item raises another's probability."""

    vocabulary: Vocabulary
    links: MeasuredFrame

    @classmethod
    def fit(
        cls,
        baskets: DataFrame,
        threshold: Threshold = _COOCCURRENCE_THRESHOLD,
        min_pull: float = 0.05,
    ) -> CooccurrenceModel:
        """Fit the model on frequent item pairs.

        An item's ``pull`` values sum to less than the mean size of its baskets, so ``min_pull``
        also bounds the number of links per item.
        """
        encoded = encode_baskets(baskets, Threshold(min_count=1))
        n_baskets = encoded.vocabulary.n_baskets
        expected_support_sql = (
            f"double(item_support) * other_support / {max(n_baskets, 1)}"
        )
        links = (
            find_frequent_pairs(encoded.at_least(threshold.count(n_baskets)))
            .selectExpr(
                "stack(2, item_1, item_2, item_support, item_2, item_1, other_support)"
                " AS (code, target, held)",
                f"support - {expected_support_sql} AS excess",
            )
            .selectExpr("code", "target", f"excess / (held + {_PRIOR_BASKETS}) AS pull")
            .where(col("pull") >= min_pull)
            .groupBy("code")
            .agg(expr("collect_list(struct(target, pull)) AS links"))
        )
        return cls(encoded.vocabulary, checkpoint_and_measure(links))

    def complete(self, baskets: DataFrame, count: int) -> DataFrame:
        """Predict the top ``count`` missing items per basket as ``basket_id, rank, item``."""
        encoded = self.vocabulary.encode(baskets)
        known_items = encoded.frame.repartition(
            self._scoring_tasks(encoded, count), "basket_id"
        )
        return self._best_unknown(known_items, "basket_id", _BASKET_SCORE_SQL, count)

    def recommend(self, baskets: DataFrame, user_col: str, count: int) -> DataFrame:
        """Recommend ``count`` unseen items per user with purchases: ``user_col``, ``rank, item``.

        Each user's history is reduced to a set of vocabulary items, regardless of basket count.
        """
        encoded = self.vocabulary.encode(
            baskets.dropna(subset=user_col), keep=[user_col]
        )
        histories = (
            encoded.frame.select(user_col, explode("codes").alias("code"))
            .repartition(_estimate_task_count(encoded), user_col, "code")
            .distinct()
            .repartition(self._scoring_tasks(encoded, count), user_col)
            .groupBy(user_col)
            .agg(expr("collect_set(code) AS codes"))
        )
        return self._best_unknown(histories, user_col, _HISTORY_SCORE_SQL, count)

    def _scoring_tasks(self, baskets: EncodedBaskets, count: int) -> int:
        """Estimate the task count from the candidates, which are much larger than the baskets."""
        item_codes = baskets.frame.selectExpr("explode(codes) AS code")
        link_counts = lookup_join(
            item_codes, self.links.select("code", "size(links) AS n"), ["code"], "left"
        )
        n_candidates = link_counts.selectExpr("count(*) + coalesce(sum(n), 0)").first()[
            0
        ]
        n_popular = count * baskets.table.rows
        return estimate_partitions(
            item_codes.sparkSession, _CANDIDATE_BYTES * (n_candidates + n_popular)
        )

    def _best_unknown(
        self, known_items: DataFrame, key_col: str, evidence_sql: str, count: int
    ) -> DataFrame:
        """Rank the items not in each key's ``codes`` by popularity plus co-occurrence evidence.

        Items without evidence are scored on popularity alone, so the only candidates needed are
        the linked items and the ``count`` most popular unseen items. The least popular of the
        latter sets the minimum score. No shuffle is needed if ``known_items`` is partitioned by
        ``key_col``.
        """
        popular_sql = f"slice(array_except(sequence(1, size(codes) + {count}), codes), 1, {count})"
        seed_items = (
            known_items.selectExpr(
                "*", "size(codes) AS n_known", f"{popular_sql} AS popular"
            )
            .selectExpr("*", "array_max(popular) AS last_popular")
            .selectExpr("*", "posexplode(concat(codes, popular)) AS (place, code)")
        )
        # Each known item emits its links, plus itself with a null pull to mark it for exclusion.
        exclusion_sql = "struct(code AS target, double(NULL) AS pull)"
        candidates_sql = (
            f"if(place < n_known, array_append(coalesce(links, array()), {exclusion_sql}),"
            " array(struct(code AS target, 0D AS pull)))"
        )
        candidates = (
            lookup_join(seed_items, self.links, ["code"], "left")
            .select(
                key_col,
                "n_known",
                "last_popular",
                expr(f"inline({candidates_sql}) AS (code, pull)"),
            )
            .groupBy(key_col, "n_known", "last_popular", "code")
            .agg(
                expr(f"{evidence_sql} AS evidence"),
                expr("any(pull IS NULL) AS is_known"),
            )
            .where("NOT is_known")
        )
        items = self.vocabulary.table
        n_baskets = max(self.vocabulary.n_baskets, 1)
        cutoffs = items.select("code AS last_popular", "support AS to_beat")
        # Truncate scores so that floating-point summation order does not affect tie-breaking.
        scored = (
            lookup_join(
                lookup_join(candidates, items, ["code"]),
                cutoffs,
                ["last_popular"],
                "left",
            )
            .where(f"support + evidence * {n_baskets} >= coalesce(to_beat, 0)")
            .withColumn(
                "score", expr(f"bigint(1e9 * (support / {n_baskets} + evidence))")
            )
        )
        return top_n_per_group(
            scored, count, [desc("score"), "code"], [key_col]
        ).select(key_col, "rank", "item")


def hold_out_last_item(baskets: DataFrame) -> DataFrame:
    """Move the last item to ``hidden`` for evaluation, dropping baskets with no other items."""
    return (
        baskets.withColumn("hidden", expr("try_element_at(items, -1)"))
        .withColumn("items", expr("array_remove(items, hidden)"))
        .where("size(items) > 0")
    )


def _estimate_task_count(baskets: EncodedBaskets) -> int:
    return estimate_partitions(baskets.frame.sparkSession, baskets.table.bytes)
