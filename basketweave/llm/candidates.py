"""Candidate pair generation by prefix filtering.

Input texts are the rows of :func:`prefixes.profile_texts`, labelled with their current
``component``. Texts in the same component are never paired, so an already connected group adds no
work. In each pair, the larger text probes with its adaptive prefix, and the smaller text is indexed
by a shorter prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from basketweave.llm.prefixes import LEVELS_PER_DOUBLING, SKETCH_WORDS, SimilarityConfig
from basketweave.plans.joins import lookup_join, union_all
from basketweave.plans.measured import MeasuredFrame, checkpoint_and_measure
from basketweave.plans.ranking import top_n_per_group

# Shingles in more than 2 ** 5 texts are hot: their postings are counted before the join.
_HOT_TOKEN_CONDITION = f"level > {5 * LEVELS_PER_DOUBLING}"
# A posting list is oversized (``is_crowded``) if it would produce more pairs per posting than this.
_MAX_PAIRS_PER_POSTING = 32
# Long posting lists are joined in square tiles with about this many postings per side.
_TILE_POSTINGS = 1024
_TEXT_FIELDS = "node, component, size, lone, needed, place, sketch"


def find_hot_posting_lists(
    texts: DataFrame, similarity: SimilarityConfig
) -> MeasuredFrame:
    """Return statistics for each hot ``token`` whose posting list spans multiple components.

    ``main`` is the component with the most postings, ``n_all`` counts all postings, and ``n_other``
    counts those outside ``main``. The ``crowding`` metric estimates the number of pairs that the
    oversized lists would produce.
    """
    hot_lists = (
        _build_postings(texts, similarity)
        .where(_HOT_TOKEN_CONDITION)
        .groupBy("token", "text.component")
        .count()
        .groupBy("token")
        .agg(
            expr("max_by(component, count) AS main"),
            expr("sum(count) AS n_all"),
            expr("sum(count) - max(count) AS n_other"),
        )
        .where("n_other > 0")
        .withColumn("is_crowded", F.col("n_other") > 2 * _MAX_PAIRS_PER_POSTING)
    )
    return checkpoint_and_measure(
        hot_lists,
        crowding="coalesce(sum(if(is_crowded, double(n_all) * n_other, 0)), 0)",
    )


def generate_leader_pairs(
    texts: DataFrame,
    hot_lists: MeasuredFrame,
    similarity: SimilarityConfig,
    attempt: int,
) -> DataFrame:
    """Return at most one ``node, partner, size`` candidate per component in an oversized list.

    Each text is compared with only two leaders per posting list. The first attempt picks the text
    with the fewest shingles rarer than the token and the text with the most shingles more frequent
    than it, as is typical of the original of many near duplicates. Later attempts pick at random.
    """
    oversized_tokens = hot_lists.where("is_crowded").select("token")
    postings = checkpoint_and_measure(
        lookup_join(
            _build_postings(texts, similarity).where(_HOT_TOKEN_CONDITION),
            oversized_tokens,
            ["token"],
        )
    )
    sort_keys = [f"xxhash64({attempt}, {seed}, text.node)" for seed in range(2)]
    if attempt == 0:
        sort_keys = ["text.place, -text.size", "text.place - text.size, text.size"]
    leaders_sql = ", ".join(
        f"min_by(text, struct({key}, text.node))" for key in sort_keys
    )
    leaders = postings.frame.groupBy("token").agg(
        expr(f"array({leaders_sql}) AS leaders")
    )
    candidates = (
        lookup_join(postings, leaders, ["token"])
        .selectExpr("text AS a", "explode(leaders) AS b")
        .where(f"a.component != b.component AND {_sketch_filter_sql(similarity)}")
        .selectExpr(
            "a.component",
            "a.node",
            "b.node AS partner",
            "a.size",
            f"{_MIN_DIFFERENCE_SQL} AS difference",
        )
    )
    top_candidates = top_n_per_group(
        candidates, 1, ["difference", "node", "partner"], ["component"]
    )
    return top_candidates.select("node", "partner", "size")


def generate_prefix_pairs(
    texts: DataFrame, hot_lists: MeasuredFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all cross-component candidate pairs as ``node, partner, size, component, matches``.

    In a hot posting list, texts outside the main component probe all texts, while texts in the main
    component probe only those outside it.
    """
    postings = _build_postings(texts, similarity)
    single_tile = dict.fromkeys(["probing", "found"], expr("array(0L)"))
    cold_postings = postings.where(f"NOT {_HOT_TOKEN_CONDITION}").withColumns(
        single_tile
    )
    n_rows, n_cols = (
        f"ceil({count} / {_TILE_POSTINGS})" for count in ("n_other", "n_all")
    )
    row, col = (f"pmod(xxhash64(text.node), {count})" for count in (n_rows, n_cols))

    def row_tiles_sql(grid: int) -> str:
        return f"transform(sequence(0L, {n_cols} - 1), at -> 2 * ({row} * {n_cols} + at) + {grid})"

    def column_tiles_sql(grid: int) -> str:
        return f"transform(sequence(0L, {n_rows} - 1), at -> 2 * (at * {n_cols} + {col}) + {grid})"

    hot_postings = lookup_join(
        postings.where(_HOT_TOKEN_CONDITION), hot_lists, ["token"]
    ).selectExpr(
        *postings.columns,
        f"if(text.component = main, {column_tiles_sql(1)}, {row_tiles_sql(0)}) AS probing",
        f"concat({column_tiles_sql(0)}, if(text.component = main, array(), {row_tiles_sql(1)})) AS found",
    )
    tiled = union_all([cold_postings, hot_postings])
    probes = tiled.where("probes").selectExpr(
        "token", "explode(probing) AS tile", "text AS a"
    )
    indexed = tiled.where("is_indexed").selectExpr(
        "token", "explode(found) AS tile", "text AS b"
    )

    numerator, denominator = similarity.ratio.as_integer_ratio()
    max_overlap = "least(a.size - a.place, b.size - b.place) + a.needed - 1"
    return (
        probes.join(indexed.hint("merge"), ["token", "tile"])
        .where("a.component != b.component AND (b.size, b.node) < (a.size, a.node)")
        .where(
            f"{numerator + denominator} * ({max_overlap}) >= {numerator} * (a.size + b.size)"
        )
        .where(_sketch_filter_sql(similarity))
        .groupBy(
            "a.node",
            F.col("b.node").alias("partner"),
            "a.size",
            "a.component",
            "a.needed",
        )
        .agg(F.count("*").alias("matches"))
        .where("matches >= needed")
        .drop("needed")
    )


def _build_postings(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per prefix ``token``, with its ``text`` and its probe and index flags."""
    numerator, denominator = similarity.ratio.as_integer_ratio()
    max_overlap = f"size - place + {similarity.most_matches - 1}"
    return (
        texts.selectExpr("*", "posexplode(tokens) AS (at, token)")
        .withColumns({"place": expr("lone + at"), "level": expr("levels[at]")})
        .withColumn("sketch", expr(f"if({_HOT_TOKEN_CONDITION}, sketch, NULL)"))
        .selectExpr(
            "token",
            "level",
            f"struct({_TEXT_FIELDS}) AS text",
            f"{denominator} * (size - place + needed - 1) >= {numerator} * size AS probes",
            f"{numerator + denominator} * ({max_overlap}) >= {2 * numerator} * size AS is_indexed",
        )
        .where("probes OR is_indexed")
    )


# Lower bound on the size of the symmetric difference between the shingle sets of texts a and b.
# Only hot postings have sketches.
_MIN_DIFFERENCE_SQL = "(a.lone + b.lone + coalesce({}, 0))".format(
    " + ".join(
        f"bit_count(a.sketch[{word}] ^ b.sketch[{word}])"
        for word in range(SKETCH_WORDS)
    )
)


def _sketch_filter_sql(similarity: SimilarityConfig) -> str:
    numerator, denominator = similarity.ratio.as_integer_ratio()
    min_difference = f"greatest({_MIN_DIFFERENCE_SQL}, abs(a.size - b.size))"
    return f"{denominator + numerator} * {min_difference} <= {denominator - numerator} * (a.size + b.size)"
