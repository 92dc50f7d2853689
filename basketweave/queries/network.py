"""Item pair and co-occurrence graph queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketweave.operators import graph, hierarchy, pairs, significance
from basketweave.operators.threshold import Threshold
from basketweave.operators.vocabulary import EncodedBaskets, encode_baskets
from basketweave.plans.measured import checkpoint
from basketweave.plans.workspace import new_folder_path
from basketweave.queries import sql
from basketweave.queries.datasets import POSTS, RECEIPTS, read_dataset


def _encode_repeated_tags(spark: SparkSession, data_dir: str) -> EncodedBaskets:
    return encode_baskets(read_dataset(spark, data_dir, POSTS), Threshold(min_count=2))


def pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute affinity metrics for all pairs of frequent items to find complements and substitutes."""
    receipts = read_dataset(spark, data_dir, RECEIPTS)
    return pairs.pair_affinity(encode_baskets(receipts, Threshold(0.01)))


PAIR_AFFINITY_SQL = f"""
WITH {sql.RECEIPTS}, {sql.ranked(sql.share(0.01))}, together AS (
    SELECT x.item AS item_a, y.item AS item_b, count(*) AS shared
    FROM ordered x JOIN ordered y USING (tid) GROUP BY ALL
), scored AS (
    SELECT x.item AS item_a, y.item AS item_b, x.n::DOUBLE AS n, x.support AS a, y.support AS b
    FROM ranked x JOIN ranked y ON x.item < y.item
)
SELECT item_a, item_b, coalesce(shared, 0) AS support, n * support / (a * b) AS lift,
       support / (a + b - support) AS jaccard,
       (n * support - a * b) / nullif(sqrt(a * b * (n - a) * (n - b)), 0) AS phi
FROM scored LEFT JOIN together USING (item_a, item_b)
"""


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten co-occurring tags for each tag, including rare tags."""
    return pairs.find_related_items(_encode_repeated_tags(spark, data_dir), count=10)


RELATED_TAGS_SQL = f"""
WITH {sql.POSTS}, {sql.PAIRS}
SELECT item, other, support,
       row_number() OVER (PARTITION BY item ORDER BY support DESC, other) AS rank,
       support / held AS confidence
FROM pair WHERE support >= 2 QUALIFY rank <= 10
"""


def tag_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph of strongly co-occurring tags."""
    return graph.find_item_families(
        _encode_repeated_tags(spark, data_dir), min_similarity=1 / 20
    )


TAG_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.POSTS}, {sql.PAIRS}, link AS MATERIALIZED (
    SELECT item, other FROM pair WHERE support >= 2 AND 20 * support >= held + other_held - support
), reached AS (
    SELECT item, item AS origin FROM link GROUP BY item HAVING item < min(other)
    UNION
    SELECT other, origin FROM reached JOIN link USING (item) WHERE other > origin
)
SELECT item, min(origin) AS family, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached GROUP BY item
"""


def item_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's centrality in the co-occurrence graph using ten PageRank iterations."""
    return graph.compute_item_centrality(
        _encode_repeated_tags(spark, data_dir), iterations=10
    )


ITEM_CENTRALITY_SQL = f"""
WITH RECURSIVE {sql.POSTS}, {sql.PAIRS}, link AS MATERIALIZED (
    SELECT item, other, support / sum(support) OVER (PARTITION BY item) AS part,
           count(DISTINCT item) OVER () AS n_linked
    FROM pair WHERE support >= 2
), spread AS (
    SELECT 0 AS step, item, count(*) AS degree, 1 / n_linked AS score FROM link GROUP BY ALL
    UNION ALL
    SELECT step + 1, other, count(*), 0.15::DOUBLE / n_linked + 0.85::DOUBLE * sum(score * part)
    FROM spread JOIN link USING (item) WHERE step < 10 GROUP BY step, other, n_linked
)
SELECT item, degree, score FROM spread WHERE step = 10
"""


def derive_tag_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a broad-to-narrow tag hierarchy from co-occurrence and write its edges to Parquet."""
    tags = checkpoint(hierarchy.derive_hierarchy(read_dataset(spark, data_dir, POSTS)))
    hierarchy.get_hierarchy_edges(tags).write.parquet(
        new_folder_path(spark, "tag_parents")
    )
    return tags


DERIVE_TAG_HIERARCHY_SQL = f"""
WITH RECURSIVE {sql.POSTS}, {sql.PAIRS}, link AS MATERIALIZED (
    SELECT item, first(other ORDER BY other_held, other DESC) AS parent FROM pair
    WHERE support >= 2 AND 2 * support >= held
      AND (other_held > held OR other_held = held AND other < item)
    GROUP BY item
), path AS (
    SELECT DISTINCT item, held, item AS above, 0::BIGINT AS distance FROM counted
    UNION ALL
    SELECT path.item, held, parent, distance + 1 FROM path JOIN link ON link.item = above
), subtree AS (
    SELECT above AS item, count(DISTINCT tid) AS subtree_support
    FROM member JOIN path USING (item) GROUP BY above
)
SELECT item, held AS support, parent, arg_max(above, distance) AS root, max(distance) AS depth,
       subtree_support
FROM path JOIN subtree USING (item) LEFT JOIN link USING (item) GROUP BY ALL
"""


def significant_tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tag pairs that co-occur more often than expected by chance, at a 1% false discovery rate."""
    return significance.find_significant_pairs(
        read_dataset(spark, data_dir, POSTS), 0.01
    )
