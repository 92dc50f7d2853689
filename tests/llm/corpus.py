"""Test corpus builders and brute-force reference implementations."""

from __future__ import annotations

import base64
import random
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from basketweave.llm.byte_pairs import SPLIT_PATTERN
from basketweave.llm.queries import RANK_FILE, TOKENIZER_FILE
from basketweave.llm.vocabularies import resolve_vocabulary_path
from basketweave.sources.tables import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "One  TWO",
    "it's we'll 'tis x'' don't! 12,345.6e7 <|endoftext|> a\x00b \x1c\x1f c",
    "Ünï Çödé İstanbul K  x   y 　 z\u0085 日本語、です。 😀👩‍🔬 é",
    "﻿mark  then   spaces \n\n  indented\r\nend \n",
]
# Temporary column names used by the operators and their helpers, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = (
    "row key digest length prefix word bits survives names order tie rank count component "
    "_salt _salts _range _group _rows a.b"
).split()


def documents(spark: SparkSession, texts: Iterable) -> DataFrame:
    """Create a documents DataFrame from texts (numbered from 0) or ``(doc_id, text)`` pairs."""
    records = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return create_small_dataframe(spark, records, "doc_id long, text string")


def with_extra_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column for each internal name and extra name, with that name as its value."""
    return df.withColumns(
        {name: lit(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names)}
    )


def has_extra_columns(rows: Sequence) -> bool:
    """Return whether the internal-name columns from :func:`with_extra_columns` are preserved."""
    return bool(rows) and all(
        row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the optimised physical plan in formatted explain mode."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words mixed with common stop words."""

    def random_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(["the", "of", "a", "in", "to", "and"])
        return "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3)
        )

    sentences = (
        " ".join(random_word() for _ in range(min(12, remaining)))
        for remaining in range(n_words, 0, -12)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def shingles(text: str | None, width: int) -> frozenset:
    """Return the distinct word n-grams; a non-blank text under ``width`` words yields one."""
    words = re.findall(r"[^\x20\x09-\x0d]+", ascii_lower(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def expected_near_duplicate_rows(
    texts: Sequence, width: int, threshold: str
) -> list[tuple]:
    """Return each text's id, shingle count, component id (minimum member id) and component size."""
    shingle_sets = [shingles(text, width) for text in texts]
    labels = list(range(len(shingle_sets)))
    for left, right in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= Fraction(threshold) * len(
            shingle_sets[left] | shingle_sets[right]
        ):
            low, high = sorted([labels[left], labels[right]])
            labels = [low if label == high else label for label in labels]
    return [
        (i, len(shingle_sets[i]), label, labels.count(label))
        for i, label in enumerate(labels)
    ]


def generic_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Find the spans of the three generic secret types using simple regex scans."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_nearest_neighbors(
    vectors: dict[int, Sequence[float]], query_id: int, k: int
) -> list[tuple[float, int]]:
    """Return ``(distance, id)`` for the query's ``k`` nearest neighbours, excluding itself."""
    query_vector = np.array(vectors[query_id], float)
    candidates = (
        (np.sqrt(((query_vector - v) ** 2).sum()), i)
        for i, v in vectors.items()
        if i != query_id
    )
    return sorted(candidates)[:k]


@cache
def whole_text_encoding() -> tiktoken.Encoding:
    """Build a reference tiktoken encoding directly from the rank file."""
    lines = map(str.split, resolve_vocabulary_path(RANK_FILE).read_text().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def tokenizer(name: str = TOKENIZER_FILE) -> Tokenizer:
    """Load a tokenizer that treats special token strings as ordinary text."""
    hf_tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(name)))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def token_ids(text: str | None, name: str = TOKENIZER_FILE) -> list[int]:
    """Return the token ids from encoding the full text in a single call."""
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids
