"""Significance testing for item co-occurrence, without a support threshold."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from basketweave.operators.pairs import (
    SORTED_PAIR_EXPRS,
    count_encoded_pairs,
    decode_pairs,
)
from basketweave.operators.threshold import Threshold
from basketweave.operators.vocabulary import encode_baskets
from basketweave.plans.joins import lookup_join
from basketweave.plans.measured import checkpoint_and_measure
from basketweave.plans.ranking import with_running_total

_COUNT_COLUMNS = ["fewer", "more", "support"]
# Largest input to Spark's factorial. Above it, Stirling's series is exact to double precision.
_MAX_FACTORIAL_INPUT = 20


def find_significant_pairs(
    baskets: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return pairs that co-occur more often than by chance as ``item_a, item_b, support, log_p``.

    Every pair of items, observed or not, counts as a one-sided Fisher exact test, and the step-up
    procedure of Benjamini and Hochberg (1995) sets the cutoff. Pairs with the same three counts have
    the same p-value, so only distinct combinations of counts are tested and sorted.
    """
    if not 0 < false_discovery_rate < 0.5:
        raise ValueError(
            f"the rate must be between 0 and 0.5, not {false_discovery_rate}"
        )
    encoded = encode_baskets(baskets, Threshold(min_count=1))
    items = encoded.vocabulary.table
    n_baskets = encoded.vocabulary.n_baskets
    pairs = count_encoded_pairs(encoded)
    for item_col, support_col in (("item_1", "fewer"), ("item_2", "more")):
        pairs = lookup_join(
            pairs,
            items.select(f"code AS {item_col}", f"support AS {support_col}"),
            [item_col],
        )
    # A pair whose support does not exceed its expected value has a p-value of at least 0.5.
    pairs = checkpoint_and_measure(
        pairs.where(f"support * {n_baskets}D > double(fewer) * more")
    )

    log_p_values = with_log_p_value(
        pairs.gathered.groupBy(*_COUNT_COLUMNS).count(), n_baskets
    )
    alpha_per_rank = false_discovery_rate / max(math.comb(items.rows, 2), 1)
    ranked = checkpoint_and_measure(
        with_running_total(
            log_p_values, col("count"), ["log_p", *_COUNT_COLUMNS], name="place"
        ),
        cut=f"coalesce(max(if(log_p <= ln({alpha_per_rank!r}D * place), log_p, NULL)), double('-inf'))",
    )
    significant = ranked.frame.where(col("log_p") <= ranked.metrics["cut"]).select(
        *_COUNT_COLUMNS, "log_p"
    )
    decoded = decode_pairs(
        lookup_join(pairs, significant, _COUNT_COLUMNS), encoded.vocabulary
    )
    return decoded.selectExpr(*SORTED_PAIR_EXPRS, "support", "log_p")


def with_log_p_value(counts: DataFrame, n_baskets: int) -> DataFrame:
    """Add ``log_p``, the log p-value of a one-sided Fisher exact test.

    The p-value is the probability that random sets of ``fewer`` and ``more`` baskets overlap in at
    least ``support`` baskets. ``support`` must be above its expected value.

    To avoid underflow, the tail is summed relative to its first term, which is kept in log space.
    The terms decay at least as fast as those of a Poisson distribution with mean ``support``, so the
    sum is truncated where they become negligible.
    """
    n = f"{n_baskets}L"
    log_first_term = (
        f"{_log_falling_factorial('fewer', 'support')} - {_log_factorial('support')}"
        f" + {_log_falling_factorial('more', 'support')}"
        f" + {_log_falling_factorial(f'({n} - more)', '(fewer - support)')} - {_log_falling_factorial(n, 'fewer')}"
    )
    next_term = f"so_far.term * (fewer - k) * (more - k) / (k + 1) / ({n} - fewer - more + k + 1)"
    tail_sum = f"""aggregate(
        sequence(support, least(fewer, support + 40 + bigint(10 * sqrt(support)))),
        named_struct('term', 1D, 'total', 1D),
        (so_far, k) -> named_struct('term', {next_term}, 'total', so_far.total + {next_term})
    ).total"""
    return counts.withColumn("log_p", expr(f"{log_first_term} + ln({tail_sum})"))


def _log_falling_factorial(n: str, k: str) -> str:
    """Return SQL for ``ln(n! / (n - k)!)`` that avoids catastrophic cancellation."""
    n_minus_k = f"({n} - {k})"
    series = f"{k} * (ln({n}) - 1) + ({n_minus_k} + 0.5D) * log1p({k} / {n_minus_k})"
    return (
        f"if({n_minus_k} <= {_MAX_FACTORIAL_INPUT}, {_log_factorial(n)} - ln(factorial({n_minus_k})),"
        f" {series} + {_stirling_remainder(n)} - {_stirling_remainder(n_minus_k)})"
    )


def _log_factorial(n: str) -> str:
    series = (
        f"({n} + 0.5D) * ln({n}) - {n} + ln(2 * pi()) / 2 + {_stirling_remainder(n)}"
    )
    return f"if({n} <= {_MAX_FACTORIAL_INPUT}, ln(factorial({n})), {series})"


def _stirling_remainder(n: str) -> str:
    return f"(pow({n}, -1) / 12 - pow({n}, -3) / 360 + pow({n}, -5) / 1260 - pow({n}, -7) / 1680)"
