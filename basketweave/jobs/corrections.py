"""Change data capture (CDC) for stored transactions, with incrementally maintained itemsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit

from basketweave.jobs.output import split_valid_invalid
from basketweave.operators import incremental
from basketweave.operators.baskets import tokenize
from basketweave.operators.incremental import TrackedItemsets
from basketweave.operators.threshold import Threshold
from basketweave.plans.joins import lookup_join
from basketweave.plans.measured import checkpoint, checkpoint_and_measure
from basketweave.sources.stored import BatchId, StoredTable

_FIRST_LOAD = "first-load"


class TransactionStore:
    """A merge-on-read transaction table, keyed by ``line_id`` and updated from change feeds.

    The base table is written once. A separate table holds the latest change for each line,
    including tombstones, so feeds can arrive out of order or be replayed. Applying a feed
    neither reads nor writes the base table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._originals = StoredTable(spark, f"{folder}/lines")
        self._changes = StoredTable(spark, f"{folder}/changes", _get_latest_changes)
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")

    def create(self, lines: DataFrame) -> None:
        """Write the initial ``line_id, line`` rows to the base table."""
        self._originals.replace(_FIRST_LOAD, lines.select("line_id", "line"))

    def apply(self, change_feed: DataFrame, batch_id: BatchId) -> None:
        """Merge ``change_id, line_id, op, changed_at, line`` rows, keeping the latest per line."""
        valid, invalid = split_valid_invalid(change_feed, _change_checks())
        self.quarantine.append(batch_id, invalid)
        changes = valid.selectExpr(
            "line_id", "changed_at", "change_id", "op = 'delete' AS is_deleted", "line"
        )
        self._changes.merge(batch_id, changes)

    def lines(self) -> DataFrame:
        """Return the current ``line_id, line`` rows and their ``origin``: kept, replaced or added.

        The base table is not shuffled unless there are too many changed ids to broadcast.
        """
        base_rows = self._originals.read().withColumn("origin", lit("kept"))
        if not self._changes.exists():
            return base_rows
        changes = self._changes.read()
        changed_ids = checkpoint_and_measure(changes.select("line_id"))
        matched_ids = lookup_join(
            base_rows, changed_ids, ["line_id"], "left_semi"
        ).selectExpr("line_id", "'replaced' AS origin")
        upserts = lookup_join(
            changes.where("NOT is_deleted"), matched_ids.distinct(), ["line_id"], "left"
        )
        return lookup_join(
            base_rows, changed_ids, ["line_id"], "left_anti"
        ).unionByName(
            upserts.selectExpr("line_id", "line", "coalesce(origin, 'added') AS origin")
        )

    def baskets(self) -> DataFrame:
        """Return a snapshot of the current lines as baskets, unaffected by later change feeds."""
        return tokenize(self.lines().selectExpr("line_id AS basket_id", "line"))


def get_basket_deltas(
    before: DataFrame, after: DataFrame, changed_ids: DataFrame
) -> DataFrame:
    """Return the before (``sign`` -1) and after (``sign`` 1) images of the changed baskets."""
    signed_baskets = before.selectExpr("*", "-1 AS sign").unionByName(
        after.selectExpr("*", "1 AS sign")
    )
    return checkpoint(
        lookup_join(signed_baskets, changed_ids, ["basket_id"], "left_semi")
    )


class ItemsetStore:
    """Stores frequent itemsets and the state needed for exact incremental updates."""

    def __init__(
        self, spark: SparkSession, folder: str, threshold: Threshold, max_len: int
    ):
        self._threshold = threshold
        self._max_len = max_len
        self._tracked = StoredTable(spark, f"{folder}/tracked")
        self.frequent = StoredTable(spark, f"{folder}/frequent")

    def tracked(self) -> TrackedItemsets:
        """Return a snapshot of the state as of the latest batch, unaffected by later batches."""
        metadata = self._tracked.notes()
        if metadata.get("max_len", self._max_len) != self._max_len:
            raise ValueError(
                f"the stored itemsets were mined with max_len {metadata['max_len']}"
            )
        return TrackedItemsets(
            self._tracked.read(), metadata["n_baskets"], metadata["ceiling"]
        )

    def create(self, baskets: DataFrame) -> None:
        """Mine and store the initial itemsets."""
        self.update(baskets.withColumn("sign", lit(1)), baskets, _FIRST_LOAD)

    def update(self, changes: DataFrame, baskets: DataFrame, batch_id: BatchId) -> None:
        """Apply signed ``changes``. ``baskets`` must be the full table after those changes."""
        if not self._tracked.has_batch(batch_id):
            mining_args = (baskets, self._threshold, self._max_len)
            if self._tracked.exists():
                state = incremental.update(self.tracked(), changes, *mining_args)
            else:
                state = incremental.track(*mining_args)
            self._tracked.replace(
                batch_id,
                state.itemsets,
                n_baskets=state.n_baskets,
                ceiling=state.ceiling,
                max_len=self._max_len,
            )
        self.frequent.replace(batch_id, self.tracked().frequent(self._threshold))


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    latest = expr("max(struct(changed_at, change_id, is_deleted, line)) AS latest")
    return changes.groupBy("line_id").agg(latest).select("line_id", "latest.*")


def _change_checks() -> dict[str, Column]:
    return {
        "line_id is null": isnull("line_id"),
        "changed_at is null": isnull("changed_at"),
        "op is neither put nor delete": expr("(op IN ('put', 'delete')) IS NOT TRUE"),
    }
