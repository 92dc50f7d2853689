"""Export of sanitized transaction files in which no confidential itemset is frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketweave.jobs.output import publishing
from basketweave.operators.hiding import find_exposed_itemsets, hide_itemsets
from basketweave.operators.threshold import Threshold
from basketweave.plans.measured import checkpoint_and_measure
from basketweave.sources import text
from basketweave.sources.files import Location


def release_baskets(
    baskets: DataFrame,
    confidential_itemsets: DataFrame,
    threshold: Threshold,
    target: str,
) -> DataFrame:
    """Remove items to hide the confidential itemsets and write one line per basket to ``baskets/``.

    Support is recomputed from the written files, which are published only if no confidential
    itemset is frequent. Returns the baskets with their ids and ``removed`` items, both of which
    are omitted from the files.
    """
    spark = baskets.sparkSession
    with publishing(Location(spark, target)) as staging:
        sanitized = checkpoint_and_measure(
            hide_itemsets(baskets, confidential_itemsets, threshold)
        )
        baskets_path = (staging / "baskets").path
        text.write_baskets(sanitized.frame, baskets_path)
        min_count = threshold.count(sanitized.rows)
        n_exposed = find_exposed_itemsets(
            text.read_baskets(spark, baskets_path), confidential_itemsets, min_count
        ).count()
        if n_exposed:
            raise RuntimeError(
                f"{n_exposed} confidential sets are still frequent in {baskets_path}"
            )
    return sanitized.frame
