"""Near-duplicate detection by an exact Jaccard self-join on word shingles with adaptive prefixes.

Identical texts are deduplicated first. When a shingle's posting list is oversized, as in a very
large group of near duplicates, each text is first compared with a leader of that list, which
connects the group with one comparison per text. The prefix join then finds all remaining candidate
pairs across components, and these are verified against the actual words. Posting lists and groups
are never truncated, so the connected components are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    octet_length,
)

from basketweave.llm.candidates import (
    find_hot_posting_lists,
    generate_leader_pairs,
    generate_prefix_pairs,
)
from basketweave.llm.columns import pack_rows, text_digest, text_or_empty, unpack_rows
from basketweave.llm.prefixes import SimilarityConfig, profile_texts
from basketweave.llm.verification import assign_batches, verified_links
from basketweave.operators.graph import connected_components
from basketweave.plans.joins import lookup_join, shuffle_lookup_join
from basketweave.plans.limits import SERIAL_BYTES
from basketweave.plans.measured import MeasuredFrame, checkpoint_and_measure
from basketweave.plans.ranking import top_n_per_group
from basketweave.sources.tables import create_small_dataframe


class SimilarPairs(NamedTuple):
    """Similarity join result, with identical texts represented by their smallest ``doc_id``.

    ``members`` has ``doc_id, representative_id`` for every row. ``pairs`` has ``doc_id, other_id,
    jaccard`` for each matching pair of representatives, with the smaller id first and nulls last.
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Find all similar pairs of distinct texts, tokenized as in :func:`find_near_duplicates`.

    The number of pairs is quadratic in the size of a near-duplicate group. If only the groups are
    needed, :func:`find_near_duplicates` finds them without enumerating the pairs.
    """
    digests, profiles = _build_digests_and_profiles(documents, similarity)
    matchable = profiles.where("needed IS NOT NULL")
    prefixes = matchable.drop("text", "digest").withColumn("component", col("node"))
    candidates = generate_prefix_pairs(
        prefixes, find_hot_posting_lists(prefixes, similarity), similarity
    )
    edges = verified_links(assign_batches(candidates), matchable, similarity)

    representatives = digests.frame.groupBy("digest").agg(
        F.min("doc_id").alias("representative_id")
    )
    id_lookup = checkpoint_and_measure(
        shuffle_lookup_join(
            matchable.select("node", "digest"), representatives, ["digest"]
        )
    )
    for endpoint in ("node", "partner"):
        endpoint_ids = id_lookup.select(
            f"node AS {endpoint}", f"representative_id AS {endpoint}_id"
        )
        edges = lookup_join(edges, endpoint_ids, [endpoint])
    sorted_ids = array_sort(array("node_id", "partner_id"))
    return SimilarPairs(
        shuffle_lookup_join(digests, representatives, ["digest"]).select(
            "doc_id", "representative_id"
        ),
        edges.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "jaccard"
        ),
    )


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates, returning ``doc_id, n_shingles, component_id, component_size`` per row.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer words than the
    shingle width has a single shingle. A null text or one with no words has no shingles and matches
    nothing. ``n_shingles`` counts distinct 64-bit hashes; matches are verified on the actual words.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, including its own,
    or null if all are null. Rows are matched on text only: repeated rows are duplicates, but rows
    that merely share an id are not. Long texts are compared in full, the threshold is inclusive,
    other columns are ignored, and empty input produces empty output.
    """
    members = _assign_components(documents, similarity)
    nonempty_docs = members.where("component IS NOT NULL")
    groups = nonempty_docs.frame.groupBy("component").agg(
        expr("min(doc_id) AS component_id"), expr("count(*) AS component_size")
    )
    empty_docs = members.frame.where("component IS NULL").selectExpr(
        "*", "doc_id AS component_id", "1L AS component_size"
    )
    return empty_docs.unionByName(
        shuffle_lookup_join(nonempty_docs, groups, ["component"])
    ).selectExpr("doc_id", "size AS n_shingles", "component_id", "component_size")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, unchanged, per component of :func:`find_near_duplicates`.

    The row with the smallest ``doc_id`` is kept. Null ids sort last, and ties are broken
    arbitrarily. Rows with no words are always kept.
    """
    members = _assign_components(documents, similarity).where("component IS NOT NULL")
    duplicate_groups = members.frame.groupBy("component").count().where("count > 1")
    duplicates = shuffle_lookup_join(
        members, duplicate_groups, ["component"], "left_semi"
    )
    rows = lookup_join(
        pack_rows(documents, digest=text_digest(text_or_empty())),
        duplicates.select("digest", "component").distinct(),
        ["digest"],
        "left",
    )
    order_by = [asc_nulls_last("row.doc_id")]
    deduplicated = top_n_per_group(
        rows.where("component IS NOT NULL"), 1, order_by, ["component"]
    ).drop("rank")
    return unpack_rows(rows.where("component IS NULL").unionByName(deduplicated))


def _build_digests_and_profiles(
    rows: DataFrame, similarity: SimilarityConfig
) -> tuple[MeasuredFrame, DataFrame]:
    """Return ``doc_id, digest`` for every row, and the profiles of the distinct texts."""
    text = text_or_empty()
    digests = checkpoint_and_measure(
        rows.select(
            "doc_id", text_digest(text).alias("digest"), octet_length(text).alias("n")
        ),
        n_bytes="coalesce(sum(n), 0)",
    )
    profiles = profile_texts(rows, digests.metrics["n_bytes"], similarity)
    return digests.select("doc_id", "digest"), profiles


def _assign_components(
    documents: DataFrame, similarity: SimilarityConfig
) -> MeasuredFrame:
    """Return ``doc_id, digest, size, component`` per row. Rows with no words get a null component."""
    digests, profiles = _build_digests_and_profiles(documents, similarity)
    texts = _build_components(profiles.where("needed IS NOT NULL"), similarity).label(
        profiles
    )
    component_lookup = texts.selectExpr(
        "digest", "size", "if(size > 0, component, NULL) AS component"
    )
    return checkpoint_and_measure(
        shuffle_lookup_join(digests, component_lookup, ["digest"])
    )


def _build_components(
    profiles: DataFrame, similarity: SimilarityConfig
) -> _ConnectedComponents:
    """Verify leader pairs while that shrinks the oversized lists, then prefix-join the remainder."""
    components = _ConnectedComponents(profiles, similarity)
    prefixes = profiles.drop("text", "digest")
    attempt, estimated_pairs = 0, math.inf
    while True:
        texts = components.label(prefixes)
        hot_lists = find_hot_posting_lists(texts, similarity)
        previous_estimate = estimated_pairs
        estimated_pairs = hot_lists.metrics["crowding"]
        if not estimated_pairs or (
            attempt > 1 and estimated_pairs > previous_estimate / 2
        ):
            break
        components.try_links(
            generate_leader_pairs(texts, hot_lists, similarity, attempt)
        )
        attempt += 1

    # Verify each component's most likely pairs first, so that most of the rest can be skipped.
    pairs = checkpoint_and_measure(generate_prefix_pairs(texts, hot_lists, similarity))
    order_by = [desc("matches"), "node", "partner"]
    top_pairs = top_n_per_group(pairs.frame, 2, order_by, ["component"])
    components.try_links(top_pairs)
    labelled_pairs = components.label(
        components.label(pairs.frame.drop("component")), "partner", "other"
    )
    components.try_links(labelled_pairs.where("component != other"))
    return components


class _ConnectedComponents:
    """Connected components of ``node, text`` rows, based on the edges verified so far."""

    def __init__(self, texts: DataFrame, similarity: SimilarityConfig):
        self._texts = texts
        self._similarity = similarity
        empty_df = create_small_dataframe(
            texts.sparkSession, [], "node long, component long"
        )
        self._merged = MeasuredFrame(empty_df, 0, 0, {})

    def label(
        self, rows: DataFrame, node: str = "node", name: str = "component"
    ) -> DataFrame:
        """Look up the component of each id in column ``node`` and add it as column ``name``."""
        mapping = self._merged.select(f"node AS {node}", f"component AS {name}")
        return lookup_join(rows, mapping, [node], "left").withColumn(
            name, coalesce(name, node)
        )

    def try_links(self, pairs: DataFrame) -> None:
        """Verify ``node, partner, size`` candidates and merge the components of matching pairs."""
        batched = assign_batches(pairs)
        if batched.rows:
            edges = verified_links(batched, self._texts, self._similarity).drop(
                "jaccard"
            )
            existing_edges = self._merged.frame.toDF("node", "partner")
            self._merged = _find_connected_components(
                checkpoint_and_measure(edges.unionByName(existing_edges))
            )


def _find_connected_components(edges: MeasuredFrame) -> MeasuredFrame:
    """Return ``node, component`` for each endpoint, using single-task union-find on small graphs."""
    if edges.fits(SERIAL_BYTES):
        return checkpoint_and_measure(
            edges.gathered.mapInArrow(_union_find, "node long, component long")
        )
    non_loop_edges = edges.frame.where("node != partner").toDF("item_1", "item_2")
    return checkpoint_and_measure(connected_components(non_loop_edges))


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for batch in batches:
        for edge in zip(batch["node"].to_pylist(), batch["partner"].to_pylist()):
            smaller_root, larger_root = sorted(map(find_root, edge))
            parents[larger_root] = smaller_root
    columns = (list(parents), list(map(find_root, parents)))
    yield pa.record_batch(
        [pa.array(column, pa.int64()) for column in columns], ["node", "component"]
    )
