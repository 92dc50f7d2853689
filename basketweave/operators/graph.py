"""Connected components and centrality for the item co-occurrence graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketweave.operators.pairs import find_frequent_encoded_pairs, find_similar_pairs
from basketweave.operators.vocabulary import EncodedBaskets
from basketweave.plans.joins import lookup_join
from basketweave.plans.measured import MeasuredFrame, checkpoint_and_measure

_BIDIRECTIONAL_EDGES_EXPR = (
    "stack(2, item_1, item_2, item_2, item_1) AS (node, neighbour)"
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node in an ``item_1, item_2`` edge list.

    Uses randomized contraction: each iteration rehashes the nodes and maps each one to the node with
    the lowest hash among itself and its neighbours. The graph shrinks by a constant factor each
    time, so even a long path takes only a logarithmic number of iterations (Bögeholz, Brand and
    Todor, 2020).
    """
    remaining_edges = checkpoint_and_measure(edges.select("item_1", "item_2"))
    contractions: list[MeasuredFrame] = []
    while not contractions or remaining_edges.rows:
        contraction = checkpoint_and_measure(
            remaining_edges.gathered.selectExpr(_BIDIRECTIONAL_EDGES_EXPR)
            .selectExpr("node", "explode(array(node, neighbour)) AS near")
            .groupBy("node")
            .agg(
                expr(f"min_by(near, xxhash64({len(contractions)}, near)) AS component")
            )
        )
        contractions.append(contraction)
        relabelled = remaining_edges.gathered
        for endpoint in ("item_1", "item_2"):
            relabelled = lookup_join(
                relabelled,
                contraction.select(
                    f"node AS {endpoint}", f"component AS new_{endpoint}"
                ),
                [endpoint],
            )
        remaining_edges = checkpoint_and_measure(
            relabelled.where("new_item_1 != new_item_2")
            .selectExpr(
                "greatest(new_item_1, new_item_2) AS item_1",
                "least(new_item_1, new_item_2) AS item_2",
            )
            .distinct()
        )

    labels = contractions.pop()
    for contraction in reversed(contractions):
        final_labels = labels.select("node AS component", "component AS final")
        labels = checkpoint_and_measure(
            lookup_join(contraction, final_labels, ["component"], "left").selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        )
    return labels.frame


def find_item_families(baskets: EncodedBaskets, min_similarity: float) -> DataFrame:
    """Group items into the connected components formed by similar, frequent pairs.

    Returns ``item, family, family_size``. Each family is named after its lexicographically smallest
    item. Isolated items are omitted.
    """
    vocabulary = baskets.vocabulary
    edges = find_similar_pairs(baskets, min_similarity).where(
        f"support >= {vocabulary.min_count}"
    )
    item_names = vocabulary.table.select("code AS node", "item")
    members = lookup_join(connected_components(edges), item_names, ["node"])
    families = members.groupBy("component").agg(
        expr("min(item) AS family"), expr("count(*) AS family_size")
    )
    return lookup_join(members, families, ["component"]).select(
        "item", "family", "family_size"
    )


def compute_item_centrality(
    baskets: EncodedBaskets, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Run support-weighted PageRank over the frequent pairs, returning ``item, degree, score``."""
    vocabulary = baskets.vocabulary
    edges = checkpoint_and_measure(
        find_frequent_encoded_pairs(baskets).selectExpr(
            _BIDIRECTIONAL_EDGES_EXPR, "support"
        )
    )
    node_aggregates = (expr("count(*) AS degree"), expr("sum(support) AS strength"))
    nodes = checkpoint_and_measure(edges.gathered.groupBy("node").agg(*node_aggregates))
    uniform_score = 1 / max(nodes.rows, 1)
    new_score = (1 - damping) * uniform_score + damping * expr("sum(support * offer)")

    scores = nodes.select("*", f"{uniform_score!r}D AS score")
    for _ in range(iterations):
        contributions = scores.select("node AS neighbour", "score / strength AS offer")
        incoming = lookup_join(edges, contributions, ["neighbour"]).groupBy("node")
        scores = checkpoint_and_measure(
            incoming.agg(*node_aggregates, new_score.alias("score"))
        )
    decoded = lookup_join(
        scores.frame, vocabulary.table.select("code AS node", "item"), ["node"]
    )
    return decoded.select("item", "degree", "score")
