"""Credential detection and redaction using only built-in Spark functions.

A trigram index selects the candidate documents for each rule, and only those are scanned with its
regex. A rule with no required trigrams, such as a run of hexadecimal digits, scans every document.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    left,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from basketweave.llm import trigrams
from basketweave.llm.columns import let, pack_rows, text_or_empty, unpack_rows
from basketweave.plans.joins import lookup_join

MASK = "[REDACTED]"
_SPANS_TYPE = "array<struct<start: int, rule: int, end: int, kind: string>>"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that reports capture ``group`` when it has at least ``min_length`` characters.

    Matches are leftmost and non-overlapping; a match that is too short still consumes its input.
    The group must end where the match ends, and the pattern must behave the same in Python and
    Java.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def __post_init__(self) -> None:
        if trigrams.min_match_length(self.pattern) < 1 or self.min_length < 1:
            raise ValueError(f"the rule {self.kind!r} must not match empty text")


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal keys.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Credentials with a documented format.
FORMAT_RULES = (
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIzaSy[A-Za-z0-9_-]{33}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "url_password", r"://[^\s:/@]+:([^\s:/@\[\]]+)(?=@)", group=1, min_length=3
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----",
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES


def index_documents(
    documents: DataFrame, trigram_filter: set[str] | None = None
) -> DataFrame:
    """Build trigram postings for documents. Persist them to try new rules without reindexing."""
    keyed = documents.select(
        _document_key().alias("key"), text_or_empty().alias("text")
    )
    return trigrams.build_postings(keyed, trigram_filter)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets``, an array of ``kind, start, end`` spans sorted by start, then rule order.

    Offsets are zero-based code point positions with exclusive ends. Spans from different rules may
    overlap. Every row is preserved regardless of its ``doc_id``. Null or empty texts have no
    secrets, and long texts are scanned in full. Duplicate rows get the same spans, other columns
    pass through, and empty input produces empty output. ``index`` is a precomputed
    :func:`index_documents` result for the same documents.
    """
    scanned = _scan(documents, rules, index)
    return unpack_rows(scanned, secrets=col("secrets"))


def redact_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = MASK
) -> DataFrame:
    """Replace each run of overlapping or adjacent secrets in ``text`` with a single mask.

    All rows and columns are preserved. Texts without secrets, including nulls, are unchanged.
    """
    text, spans = col("row.text"), col("secrets")
    redacted = when(size(spans) > 0, _mask_spans(text, spans, mask)).otherwise(text)
    return unpack_rows(_scan(documents, rules, None), text=redacted)


def _document_key() -> Column:
    """Hash the id and text into a join key. Collisions merge postings and only add candidates."""
    return xxhash64("doc_id", text_or_empty())


def _scan(
    documents: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Apply the rules and return packed rows with a ``secrets`` column."""
    queries = {rule.kind: trigrams.build_trigram_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ValueError("give at least one rule, and each kind only once")
    index_queries = {kind: query for kind, query in queries.items() if query.trigrams}
    packed = pack_rows(documents, key=_document_key())
    if index_queries:
        if index is None:
            query_trigrams = set().union(
                *(query.trigrams for query in index_queries.values())
            )
            index = index_documents(documents, query_trigrams)
        packed = lookup_join(
            packed, trigrams.find_candidates(index, index_queries), ["key"], "left"
        )

    def apply_rule(rule_index: int, rule: SecretRule) -> Column:
        is_candidate = (
            array_contains("names", rule.kind)
            if rule.kind in index_queries
            else lit(True)
        )
        spans = _find_spans(text_or_empty("row.text"), rule, rule_index)
        return when(is_candidate, spans).otherwise(_empty_spans())

    spans = sort_array(concat(*(apply_rule(i, rule) for i, rule in enumerate(rules))))
    fields = ("kind", "start", "end")
    secrets = transform(spans, lambda span: struct(*(span[f].alias(f) for f in fields)))
    return packed.select("row", secrets.alias("secrets"))


def _find_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Find a rule's secret spans. End offsets are the cumulative sum of gap and match lengths."""

    def get_group_lengths(group: int) -> Column:
        return transform(regexp_extract_all(text, lit(rule.pattern), group), F.length)

    def make_span(end: Column, length: Column) -> Column:
        return struct(end - length, lit(rule_index), end, lit(rule.kind))

    def locate_secrets(secret_lengths: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(secret_lengths))
        ends = _prefix_scan(
            zip_with(gaps, get_group_lengths(0), lambda gap, n: F.length(gap) + n), add
        )
        spans = zip_with(ends, secret_lengths, make_span).cast(_SPANS_TYPE)
        valid_spans = F.filter(
            spans, lambda span: span["end"] - span["start"] >= rule.min_length
        )
        return when(size(secret_lengths) > 0, valid_spans).otherwise(_empty_spans())

    return let(get_group_lengths(rule.group), locate_secrets)


def _empty_spans() -> Column:
    return array().cast(_SPANS_TYPE)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array.

    The stride doubles on each pass. Appending one element at a time would take quadratic time.
    """

    def apply_pass(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(x, get(acc, i - stride))
            ),
        )

    def run_passes(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(initial)).cast("int")), initial, apply_pass
        )

    return let(values.cast("array<int>"), run_passes)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Redact spans by joining the surrounding text segments with ``mask``.

    UTF-32 allows constant-time access to a code point, which keeps this cheap for many spans. Each
    gap is prefixed with a space before decoding, since a leading U+FEFF would otherwise be read as
    a byte order mark.
    """

    def extract_gaps(utf32_bytes: Column) -> Column:
        def extract_gap(gap_start: Column, i: Column) -> Column:
            gap_end = coalesce(get(spans, i + 1)["start"], F.length(text) + 1)
            gap_bytes = substring(
                utf32_bytes, 4 * gap_start + 1, 4 * (gap_end - gap_start)
            )
            decoded = decode(concat(encode(lit(" "), "UTF-32"), gap_bytes), "UTF-32")
            return when(gap_end > gap_start, substr(decoded, lit(2)))

        return transform(_prefix_scan(spans["end"], greatest), extract_gap)

    gaps = let(encode(make_valid_utf8(text), "UTF-32"), extract_gaps)
    return concat_ws(mask, left(text, spans[0]["start"]), gaps)
