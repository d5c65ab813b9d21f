"""New practice problems for each user.

A user is taken to pick a category by their own taste, smoothed towards everyone's, and then a
problem by its popularity. Within a category all users thus prefer the same problems, and the best
k that a user has not tried lie within the first k + (number tried) of a *shelf*: the popularity
list of one category, or of all problems. That finds the exact top k without scoring all pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from podium.coding.practice import attributed
from podium.functions.times import timestamp_ntz_literal
from podium.models.evaluation import HOLDOUT_START, report_metrics
from podium.operators.joins import skew_join
from podium.operators.ranking import mode_per_group, top_k
from podium.operators.slices import Descending
from podium.operators.windows import running, sliced_window, whole
from podium.sources.scratch import materialize, materialize_and_measure
from podium.sources.stored import StoredTable

_USER_PROBLEM_KEYS = ["user_id", "problem_id"]
_RANKS_PER_ROW = 4096


def _rank_problems_by_popularity(past: DataFrame, tried: DataFrame) -> DataFrame:
    """Every problem on the shelf `all` and on its category's.

    `place` goes by the problem's number of `users`; `demand` is their sum over the shelf.
    """
    problems = (
        tried.groupBy("problem_id")
        .agg(count("*").alias("users"))
        .join(mode_per_group(past, ["problem_id"], "category"), "problem_id", "left")
        .selectExpr(
            "problem_id",
            "users",
            "explode(array('all', concat_ws(':', 'in', category))) AS shelf",
        )
    )
    return sliced_window(
        problems,
        ["shelf", Descending("users"), "problem_id"],
        place=running(F.sum, lit(1), ["shelf"]),
        demand=whole(F.sum, col("users"), ["shelf"]),
    )


def _generate_candidates(
    tried: DataFrame, shelves: DataFrame, k: int, common_taste: float
) -> DataFrame:
    """Untried problems among which each user's top k by `score`, and by `users`, are sure to be."""
    visits = (
        skew_join(tried, shelves, ["problem_id"]).groupBy("user_id", "shelf").count()
    )
    # Places are listed in two stages, so that one user's long list is spread over many tasks.
    places = (
        visits.selectExpr(
            "*", f"explode(sequence(1, count + {k}, {_RANKS_PER_ROW})) AS start"
        )
        .repartition("user_id", "shelf", "start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {_RANKS_PER_ROW - 1}, count + {k}))) AS place",
        )
    )
    own_taste = expr("if(shelf = 'all', 0, count / demand)")
    scored = skew_join(places, shelves, ["shelf", "place"]).select(
        *_USER_PROBLEM_KEYS,
        "users",
        (col("users") * (own_taste + common_taste)).alias("score"),
    )
    return (
        scored.groupBy(*_USER_PROBLEM_KEYS)
        .agg(F.max("score").alias("score"), F.max("users").alias("users"))
        .join(tried, _USER_PROBLEM_KEYS, "left_anti")
    )


def recommend_problems(
    practice: DataFrame,
    output: str,
    cut: str = HOLDOUT_START,
    k: int = 10,
    smoothing: float = 10.0,
) -> DataFrame:
    """Store k untried problems per user in `<output>/recommendations`, learnt before the cut.

    `smoothing` is how many tried problems everyone's taste counts for. The metrics compare the hits
    after the cut with those of recommending the most tried problems.
    """
    rows = attributed(practice)
    is_past = col("sent_at") < timestamp_ntz_literal(cut)
    past = rows.filter(is_past)
    tried, all_demand = materialize_and_measure(
        past.select(*_USER_PROBLEM_KEYS).distinct(), count("*")
    )
    shelves = materialize(_rank_problems_by_popularity(past, tried))
    candidates = materialize(
        _generate_candidates(tried, shelves, k, smoothing / max(all_demand, 1))
    )

    def best_by(column: str) -> DataFrame:
        return top_k(candidates, ["user_id"], [Descending(column), "problem_id"], k)

    table = StoredTable(practice.sparkSession, f"{output}/recommendations")
    ranked = best_by("score").select("user_id", "rank", "problem_id", "score")
    recommendations = table.replace(ranked)

    offered = recommendations.selectExpr(*_USER_PROBLEM_KEYS, "true AS personal").union(
        best_by("users").selectExpr(*_USER_PROBLEM_KEYS, "false")
    )
    hits = offered.join(
        rows.filter(~is_past).select(*_USER_PROBLEM_KEYS).distinct(), _USER_PROBLEM_KEYS
    )
    report_metrics(
        hits.selectExpr(
            "count_if(personal) AS hits", "count_if(NOT personal) AS most_tried_hits"
        ),
        output,
    )
    return recommendations
