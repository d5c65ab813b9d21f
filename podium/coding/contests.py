"""Competition scoring and leaderboards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    count,
    create_map,
    desc,
    expr,
    floor,
    lit,
    rtrim,
    split,
    struct,
    to_json,
)

from podium.functions.scoring import (
    contest_points,
    is_passed,
    speed_bonus,
    lookup_weight,
)
from podium.operators.joins import skew_join
from podium.operators.nesting import concatenate
from podium.operators.ranking import number_rows, rank_rows, top_k
from podium.operators.slices import Descending
from podium.rules import CONTEST_RULES, ContestRules
from podium.sources.scratch import materialize
from podium.sources.stored import StoredTable

PARTICIPANT_KEY = ("competition_id", "user_id")

# Conditions a submission must meet to be scored, keyed by the reason reported on failure.
_VALIDATION_RULES = {
    "no_competition": "competition_id IS NOT NULL",
    "no_user": "user_id IS NOT NULL",
    "no_runtime": "runtime IS NOT NULL",
    "zero_runtime": "runtime != 0",
    "no_time_taken": "time_taken IS NOT NULL",
}
_SCORES_JSON_KEY = ',"scores":'


def score_submissions(
    contests: DataFrame, rules: ContestRules = CONTEST_RULES
) -> DataFrame:
    """Filter to valid submissions and add their unrounded points as `earned`."""
    valid_submissions = contests.filter(" AND ".join(_VALIDATION_RULES.values()))
    return valid_submissions.withColumn("earned", contest_points(rules))


def get_skipped_submissions(contests: DataFrame) -> DataFrame:
    """Return the submissions that cannot be scored, with a `reason`."""
    cases = " ".join(
        f"WHEN NOT ({condition}) THEN '{reason}'"
        for reason, condition in _VALIDATION_RULES.items()
    )
    return contests.withColumn("reason", expr(f"CASE {cases} END")).filter(
        "reason IS NOT NULL"
    )


def explain_points(
    contests: DataFrame, rules: ContestRules = CONTEST_RULES
) -> DataFrame:
    """Return each submission's weights, bonus and points; the last two are null if unscorable."""
    return contests.select(
        "seq",
        *PARTICIPANT_KEY,
        lookup_weight("status", rules.status).alias("status_weight"),
        lookup_weight("difficulty", rules.difficulty).alias("difficulty_weight"),
        speed_bonus(rules).alias("bonus"),
        contest_points(rules).alias("points"),
    )


def compute_participant_totals(scored: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate per participant: `submissions`, the unrounded `total` and its floor, `points`."""
    total = F.sum("earned")
    return scored.groupBy(*PARTICIPANT_KEY).agg(
        count("*").alias("submissions"),
        total.alias("total"),
        floor(total).alias("points"),
        *extra_aggs,
    )


def compute_competition_totals(
    contests: DataFrame, rules: ContestRules = CONTEST_RULES
) -> DataFrame:
    """Compute totals for every participant, including those with zero points."""
    return compute_participant_totals(score_submissions(contests, rules))


def build_competition_leaderboard(
    contests: DataFrame, rules: ContestRules = CONTEST_RULES
) -> DataFrame:
    """Return each participant's points and `position` in the report, ordered by user id."""
    totals = compute_competition_totals(contests, rules).drop("submissions")
    return number_rows(totals, ["competition_id"], ["user_id"])


def competition_standings(
    contests: DataFrame, k: int = 10, rules: ContestRules = CONTEST_RULES
) -> DataFrame:
    """Return the top k participants per competition, including ties, with the gap to the winner.

    Ranks are computed over each competition's distinct scores, so large ties add no ranking cost.
    """
    totals = materialize(
        compute_competition_totals(contests, rules).select(*PARTICIPANT_KEY, "points")
    )
    score_keys = ["competition_id", "points"]
    rank_window = Window.partitionBy("competition_id").orderBy(desc("points"))
    top_scores = (
        top_k(
            totals.groupBy(*score_keys).count(),
            ["competition_id"],
            [Descending("points")],
            k,
        )
        .withColumn("rank", F.sum("count").over(rank_window) - col("count") + 1)
        .withColumn("behind", F.max("points").over(rank_window) - col("points"))
        .filter(col("rank") <= k)
    )
    participant_counts = totals.groupBy("competition_id").agg(
        count("*").alias("participants")
    )
    standings = skew_join(
        totals, top_scores.join(participant_counts, "competition_id"), score_keys
    )
    return standings.selectExpr(
        *totals.columns, "int(rank) AS rank", "behind", "participants"
    )


def build_best_attempt_leaderboard(
    contests: DataFrame, rules: ContestRules = CONTEST_RULES
) -> DataFrame:
    """Compute points and rank both over all attempts and over only the best attempt per problem."""
    totals = (
        score_submissions(contests, rules)
        .groupBy(*PARTICIPANT_KEY, "problem_id")
        .agg(F.sum("earned").alias("total"), F.max("earned").alias("best"))
        .groupBy(*PARTICIPANT_KEY)
        .agg(
            count("*").alias("problems"),
            floor(F.sum("total")).alias("points"),
            floor(F.sum("best")).alias("best_points"),
        )
    )
    ranked = rank_rows(totals, ["competition_id"], "points", ["user_id"])
    return rank_rows(
        ranked, ["competition_id"], "best_points", ["user_id"], "best_rank"
    )


def first_solvers(contests: DataFrame) -> DataFrame:
    """Find each contest problem's first solvers and their `margin` over the next distinct time."""
    problem_keys = ["competition_id", "problem_id"]
    solutions = materialize(
        contests.filter(is_passed())
        .dropna(subset=[*problem_keys, "user_id", "time_taken"])
        .groupBy(*problem_keys, "user_id")
        .agg(F.min("time_taken").alias("time_taken"))
    )
    solve_times = solutions.select(*problem_keys, "time_taken").distinct()
    fastest_times = (
        top_k(solve_times, problem_keys, ["time_taken"], 2)
        .groupBy(*problem_keys)
        .agg(
            F.min("time_taken").alias("time_taken"),
            expr("nullif(try_subtract(max(time_taken), min(time_taken)), 0)").alias(
                "margin"
            ),
        )
        .join(
            solutions.groupBy(*problem_keys).agg(count("*").alias("solvers")),
            problem_keys,
        )
    )
    first_solvers = skew_join(solutions, fastest_times, solve_times.columns)
    return first_solvers.select(*solutions.columns, "solvers", "margin")


def _build_competition_json(totals: DataFrame) -> DataFrame:
    """Build one JSON string per competition by concatenating fragments serialized in parallel."""
    member = btrim(to_json(create_map("user_id", "points")), lit("{}"))
    members = totals.select(
        *PARTICIPANT_KEY, member.alias("members"), lit(1).alias("participants")
    )
    combined = concatenate(
        members, ["competition_id"], ["user_id"], "members", ",", ["participants"]
    )
    prefix = rtrim(to_json(struct("competition_id", "participants")), lit("}"))
    return combined.select(
        concat(prefix, lit(_SCORES_JSON_KEY + "{"), "members", lit("}}"))
    ).toDF("value")


def publish_competition_reports(
    contests: DataFrame, output: str, rules: ContestRules = CONTEST_RULES
) -> DataFrame:
    """Write one JSON record per competition mapping users to points; return the stored records."""
    table = StoredTable(contests.sparkSession, output, "text")
    stored = table.replace(
        _build_competition_json(compute_competition_totals(contests, rules))
    )
    # Extract the scores verbatim; `from_json` would reserialize them with different escaping.
    return stored.select(split("value", _SCORES_JSON_KEY, 2).alias("parts")).selectExpr(
        "inline(array(from_json(parts[0] || '}', 'competition_id string, participants bigint')))",
        "left(parts[1], length(parts[1]) - 1) AS scores",
    )
