"""A bitmap prefilter that selects documents for expensive processing without shuffling text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

from basketweave.plans.limits import BROADCAST_BYTES
from basketweave.plans.measured import checkpoint

_BYTES_PER_WORD = 16


def mark_candidate_rows(df: DataFrame, targets: DataFrame, key: Column) -> DataFrame:
    """Add ``survives``, which is true for every row whose 64-bit ``key`` appears in ``targets``.

    The target keys are broadcast as a bitmap capped at the broadcast size limit. The false positive
    rate grows as the bitmap fills, but false positives only cause extra work.
    """
    n_words = max(1, BROADCAST_BYTES.of(df.sparkSession) // _BYTES_PER_WORD)
    word_index = pmod(shiftright(key, 6), n_words)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key, 64).cast("int")
    )
    bitmap = checkpoint(
        targets.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    )
    joined = df.withColumn("word", word_index).join(broadcast(bitmap), "word", "left")
    return joined.withColumn("survives", col("bits").bitwiseAND(bit_mask) != 0).drop(
        "word", "bits"
    )
