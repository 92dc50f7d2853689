"""Frequent-itemset mining and market-basket analysis on Spark DataFrames."""

from basketweave.jobs.file_mining import mine_files
from basketweave.operators.baskets import gather_baskets, tokenize
from basketweave.operators.mining import frequent_itemsets, itemsets_containing, mine
from basketweave.operators.rules import association_rules
from basketweave.operators.threshold import Threshold
from basketweave.session import build_session
from basketweave.sources.text import read_baskets, read_itemsets, write_itemsets

__all__ = [
    "Threshold",
    "association_rules",
    "build_session",
    "frequent_itemsets",
    "gather_baskets",
    "itemsets_containing",
    "mine",
    "mine_files",
    "read_baskets",
    "read_itemsets",
    "tokenize",
    "write_itemsets",
]
