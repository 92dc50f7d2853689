"""Brute-force reference implementations in pure Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

Itemset = tuple[str, ...]


def tokens(line: str | None) -> list[str]:
    """Split a line into items, preserving their order."""
    return re.findall(r"[^ \t\n\r\f]+", line or "")


def subsets(
    basket: Iterable[str | None] | None, max_len: int | None = None
) -> list[Itemset]:
    """Return a basket's non-empty subsets of up to ``max_len`` items, each sorted."""
    items = sorted({item for item in basket or () if item is not None})
    lengths = range(1, (len(items) if max_len is None else max_len) + 1)
    return [subset for length in lengths for subset in combinations(items, length)]


def frequent(
    baskets: Iterable, min_count: float, max_len: int | None = None
) -> dict[Itemset, int]:
    """Return the support count of each itemset that occurs in at least ``min_count`` baskets."""
    counts = Counter(
        subset for basket in baskets for subset in subsets(basket, max_len)
    )
    return {items: support for items, support in counts.items() if support >= min_count}


def immediate_subsets(items: Itemset) -> list[Itemset]:
    """Return the subsets formed by removing exactly one item."""
    return list(combinations(items, len(items) - 1))


def closed_itemsets(supports: dict[Itemset, int]) -> dict[Itemset, int]:
    """Return the frequent itemsets that have no proper superset with the same support."""
    non_closed = {
        (subset, count)
        for items, count in supports.items()
        for subset in immediate_subsets(items)
    }
    return dict(supports.items() - non_closed)


def support(baskets: Iterable, items: Iterable[str]) -> int:
    """Count the baskets that contain all the given items."""
    return sum(set(items) <= set(basket or ()) for basket in baskets)


def random_baskets(
    seed: int, n_baskets: int, items: Sequence[str], max_basket_size: int
) -> list[list[str]]:
    """Generate baskets by sampling with replacement, skewed towards the first items."""
    rng = random.Random(seed)
    weights = [1 / (rank + 2) for rank in range(len(items))]
    return [
        rng.choices(items, weights, k=rng.randint(0, max_basket_size))
        for _ in range(n_baskets)
    ]
