"""Connected components and PageRank as joins and aggregations over edge tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, min_by, when, xxhash64

from podium.operators.joins import RepeatedJoin, skew_join
from podium.sources.scratch import (
    iterate,
    materialize,
    materialize_and_measure,
    release,
)

# Reusing a seed lets a merged node keep its low hash, so it absorbs its neighbours quickly.
_STEPS_PER_SEED = 4
_EDGES_PER_TASK = 100_000


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node among itself and its neighbours."""
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    min_hash_node = min_by("choice", xxhash64("choice", lit(seed)))
    return candidates.groupBy("node").agg(min_hash_node.alias("label"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Merge nodes with the same label, dropping self-loops and duplicate edges."""
    labelled_edges = edges
    for endpoint in ("a", "b"):
        labelled_edges = skew_join(
            labelled_edges,
            labels.toDF(endpoint, f"label_{endpoint}"),
            [endpoint],
            like=edges,
        )
    return (
        labelled_edges.filter("label_a != label_b")
        .selectExpr("least(label_a, label_b) AS a", "greatest(label_a, label_b) AS b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its component's unique `label`, given undirected edges `a`, `b`.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each step removes a constant
    fraction of the nodes, so even a long chain takes only O(log n) steps on a shrinking graph.
    """
    edges, num_edges = materialize_and_measure(edges.select("a", "b"), count("*"))
    labels_by_step = []
    while num_edges or not labels_by_step:
        # Coalesce so that the small final steps do not each write a file per shuffle partition.
        num_partitions = num_edges // _EDGES_PER_TASK + 1
        labels = _choose_labels(edges, seed=len(labels_by_step) // _STEPS_PER_SEED)
        labels_by_step.append(materialize(labels.coalesce(num_partitions)))
        contracted_edges = _contract_edges(edges, labels_by_step[-1]).coalesce(
            num_partitions
        )
        contracted_edges, num_edges = materialize_and_measure(
            contracted_edges, count("*")
        )
        release(edges)
        edges = contracted_edges
    *earlier_labels, final_labels = labels_by_step

    def propagate_labels(labels: DataFrame) -> DataFrame:
        relabelled_df = skew_join(
            earlier_labels.pop(), labels.toDF("label", "final"), ["label"], "left"
        )
        return relabelled_df.selectExpr("node", "coalesce(final, label) AS label")

    components = iterate(final_labels, propagate_labels, len(earlier_labels))
    release(edges, *(labels for labels in labels_by_step if labels is not components))
    return components


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    relay_edges: DataFrame,
    iterations: int,
    damping: float,
) -> DataFrame:
    """Compute the `rank` of each `node` (a non-empty string), starting from uniform ranks.

    `edges` and `relay_edges` have columns `node`, `target` and `share`, the fraction of rank to
    propagate. A relay edge targets a virtual node, which collects rank and forwards it along its
    own edges in the same iteration. This models many-to-many links without an edge for each pair.
    Dangling nodes, flagged `dead_end`, distribute their rank uniformly over all nodes.
    """
    uniform_weight = 1 / max(nodes.count(), 1)
    # The virtual node with an empty ID collects all rank that is redistributed uniformly.
    teleport_weight = when(col("dead_end"), 1.0).otherwise(1 - damping)
    gather_edges = (
        relay_edges.select("node", "target", "share")
        .union(nodes.select("node", lit(""), teleport_weight))
        .union(nodes.select("node", "node", lit(1.0)))
    )
    scatter_edges = edges.select(
        "node", "target", (damping * col("share")).alias("share")
    ).union(nodes.select(lit(""), "node", lit(uniform_weight)))
    target = col("target").alias("node")
    incoming_rank = expr("sum(rank * share)").alias("rank")
    with (
        RepeatedJoin(materialize(gather_edges), ["node"]) as gather_join,
        RepeatedJoin(materialize(scatter_edges), ["node"]) as scatter_join,
    ):

        def update_ranks(ranks: DataFrame) -> DataFrame:
            for edge_join in (gather_join, scatter_join):
                ranks = edge_join.join(ranks).groupBy(target).agg(incoming_rank)
            return ranks

        return iterate(
            nodes.select("node", lit(uniform_weight).alias("rank")),
            update_ranks,
            iterations,
        )
