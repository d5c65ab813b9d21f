"""Graph analysis of the coaching network: training groups and coach transfer PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, when

from podium.games.data import Games
from podium.operators.graphs import connected_components, pagerank
from podium.operators.joins import skew_join
from podium.rules import YEARS_BETWEEN_GAMES
from podium.sources.scratch import materialize

_TRANSITION_KEY = ["id", "year"]


def _get_coach_assignments(games: Games) -> DataFrame:
    return games.entries.select("id", "year", "coach_id").dropna()


def find_training_groups(games: Games) -> DataFrame:
    """Find connected components of the athlete-coach graph, identified by lowest athlete id."""
    # Prefix the ids to avoid collisions between athletes and coaches.
    edges = (
        _get_coach_assignments(games)
        .selectExpr("'a' || id AS a", "'c' || coach_id AS b")
        .distinct()
    )
    members = connected_components(edges).selectExpr(
        "if(startswith(node, 'a'), 'athlete', 'coach') AS member_type",
        "substring(node, 2) AS member_id",
        "label",
    )
    is_athlete = col("member_type") == "athlete"
    groups = members.groupBy("label").agg(
        F.min(when(is_athlete, col("member_id"))).alias("group_id"),
        count_if(is_athlete).alias("athletes"),
        count_if(~is_athlete).alias("coaches"),
    )
    return skew_join(members, groups, ["label"]).drop("label")


def _build_transition_nodes(assignments: DataFrame) -> DataFrame:
    """Return one row per coach (`node`) in each athlete's transition between consecutive Games.

    `before` and `after` are 0/1 flags for coaching at the earlier and later Games. `n_before` and
    `n_after` are their sums per transition.
    """
    transition_nodes = materialize(
        assignments.selectExpr(
            "id",
            "'c' || coach_id AS node",
            f"stack(2, year, 1, 0, year - {YEARS_BETWEEN_GAMES}, 0, 1) AS (year, before, after)",
        )
        .groupBy(*_TRANSITION_KEY, "node")
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
    )
    coach_counts = transition_nodes.groupBy(*_TRANSITION_KEY).agg(
        F.sum("before").alias("n_before"), F.sum("after").alias("n_after")
    )
    return skew_join(transition_nodes, coach_counts, _TRANSITION_KEY)


def _build_direct_edges(transition_nodes: DataFrame) -> DataFrame:
    """Build edges for narrow transitions, weighted by their `share` of the source coach's moves."""
    sources = transition_nodes.filter("before = 1").select(
        *_TRANSITION_KEY, "node", "share"
    )
    targets = transition_nodes.filter("after = 1").select(
        *_TRANSITION_KEY, col("node").alias("target")
    )
    return (
        sources.join(targets, _TRANSITION_KEY)
        .filter("node != target")
        .groupBy("node", "target")
        .agg(F.sum("share").alias("share"))
    )


def _build_pooled_edges(transition_nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build edges and relays for wide transitions without enumerating coach pairs.

    Each target coach receives the summed contributions of all source coaches via a pool node. A
    negative self-loop cancels the own contribution of a coach who is on both sides.
    """
    transition_nodes = transition_nodes.withColumn("pool", expr("'t' || year || id"))
    relays = transition_nodes.filter("before = 1").selectExpr(
        "node", "pool AS target", "share"
    )
    edges = transition_nodes.filter("after = 1").selectExpr(
        "pool AS node", "node AS target", "1D AS share"
    )
    self_loops = transition_nodes.filter("before = 1 AND after = 1").selectExpr(
        "node", "node", "-share"
    )
    return edges.union(self_loops), relays


def compute_coach_transfer_pagerank(
    games: Games, iterations: int = 20, damping: float = 0.85, narrow_limit: int = 16
) -> DataFrame:
    """Compute each coach's PageRank (`pull`) over athlete transfers between consecutive Games.

    An athlete moves from each of their coaches to each other coach that they have at the next
    Games. Transitions with up to `narrow_limit` coaches per side become direct edges; wider ones
    are pooled, which gives the same result at linear cost.
    """
    transition_nodes = _build_transition_nodes(_get_coach_assignments(games))
    coaches = materialize(
        transition_nodes.groupBy("node").agg(
            expr("sum(after * (n_before - before))").alias("moves_in"),
            expr("sum(before * (n_after - after))").alias("moves_out"),
        )
    )
    shares = coaches.selectExpr(
        "node", "coalesce(try_divide(1, moves_out), 0) AS share"
    )
    transition_nodes = materialize(
        skew_join(
            transition_nodes.filter("n_before > 0 AND n_after > 0"), shares, ["node"]
        )
    )

    is_wide = greatest("n_before", "n_after") > narrow_limit
    pooled_edges, relays = _build_pooled_edges(transition_nodes.filter(is_wide))
    edges = _build_direct_edges(transition_nodes.filter(~is_wide)).unionByName(
        pooled_edges
    )
    nodes = coaches.selectExpr("node", "moves_out = 0 AS dead_end")
    return coaches.join(
        pagerank(nodes, edges, relays, iterations, damping), "node"
    ).selectExpr(
        "substring(node, 2) AS coach_id", "moves_in", "moves_out", "rank AS pull"
    )
