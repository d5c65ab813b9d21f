"""User ratings.

The platform's rating has no opponent: each submission adds a delta that is independent of the
current rating, so a rating is a plain sum. `compute_head_to_head_elo` is the opponent-based variant.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    floor,
    lit,
    when,
)

from podium.coding.contests import PARTICIPANT_KEY
from podium.functions.scoring import is_passed, rating_delta
from podium.functions.times import week_start
from podium.operators.joins import skew_join
from podium.operators.ranking import top_k
from podium.operators.slices import Descending
from podium.operators.windows import running, running_balance, sliced_window, whole
from podium.rules import RATING_RULES, RatingRules
from podium.sources.scratch import materialize, release, new_scratch_path
from podium.sources.stored import KeyedTable, last_by_aggregates, sum_aggregates

_COMPACTION_INTERVAL_WEEKS = 16


def compute_rating_deltas(
    submissions: DataFrame, rules: RatingRules = RATING_RULES
) -> DataFrame:
    """Filter to submissions with a user and a non-zero runtime, and add their rating `delta`."""
    valid_submissions = submissions.filter("user_id IS NOT NULL AND runtime != 0")
    return valid_submissions.withColumn("delta", rating_delta(rules))


def rating_merge_exprs(rules: RatingRules = RATING_RULES) -> dict[str, str]:
    """Return SQL aggregates that merge rows with `submissions` and `delta` into stored ratings."""
    total = f"{float(rules.initial)}D + sum(delta)"
    return {
        **sum_aggregates("submissions", "delta"),
        "total": total,
        "rating": f"floor({total})",
    }


def _aggregate_ratings(
    submissions: DataFrame, keys: list[str], rules: RatingRules
) -> DataFrame:
    return (
        compute_rating_deltas(submissions, rules)
        .groupBy(*keys)
        .agg(
            count("*").alias("submissions"),
            (rules.initial + F.sum("delta")).alias("total"),
        )
        .withColumn("rating", floor("total"))
    )


def compute_user_ratings(
    submissions: DataFrame, rules: RatingRules = RATING_RULES
) -> DataFrame:
    """Return each user's `submissions` count, unrounded `total` and `rating` (the floored total)."""
    return _aggregate_ratings(submissions, ["user_id"], rules)


def rating_history(
    submissions: DataFrame, rules: RatingRules = RATING_RULES
) -> DataFrame:
    """Return each user's running rating total and running peak after every submission."""
    order_by = ["sent_at", "kind", "seq"]
    deltas = compute_rating_deltas(submissions, rules).select(
        "user_id", *order_by, "delta"
    )
    return running_balance(
        deltas, ["user_id"], order_by, "delta", rules.initial
    ).selectExpr(
        "kind", "seq", "user_id", "step", "delta", "balance AS total_after", "peak"
    )


def rank_users_by_rating(
    submissions: DataFrame, rules: RatingRules = RATING_RULES
) -> DataFrame:
    """Return each user's rank, position and the fraction of users with a lower rating."""
    one = lit(1)
    with_counts = sliced_window(
        compute_user_ratings(submissions, rules).select("user_id", "rating"),
        [Descending("rating"), "user_id"],
        position=running(F.sum, one),
        users=whole(F.sum, one),
        in_tie=running(F.sum, one, ["rating"]),
        tied=whole(F.sum, one, ["rating"]),
    )
    return with_counts.selectExpr(
        "user_id",
        "rating",
        "position - in_tie + 1 AS rank",
        "position",
        "(users - (position - in_tie) - tied) / users AS share_below",
    )


def rating_at_contest_entry(
    submissions: DataFrame, rules: RatingRules = RATING_RULES
) -> DataFrame:
    """Return each participant's total before their first submission to a contest, and its mean.

    The mean is per competition. Entry rows are unioned with the user's submissions and take the
    running sum at that point, which avoids joining a user's history to each of their competitions.
    """
    deltas = compute_rating_deltas(submissions, rules)
    entries = (
        deltas.filter("competition_id IS NOT NULL")
        .groupBy(*PARTICIPANT_KEY)
        .agg(
            F.min("sent_at").alias("sent_at"),
            lit(0).alias("counts"),
            lit(0.0).alias("delta"),
        )
    )
    history = deltas.selectExpr("user_id", "sent_at", "1 AS counts", "delta", "seq")
    timeline = sliced_window(
        entries.unionByName(history, allowMissingColumns=True),
        ["user_id", "sent_at", "counts", "seq", "competition_id"],
        prior_submissions=running(F.sum, col("counts"), ["user_id"]),
        gained=running(F.sum, col("delta"), ["user_id"]),
    )
    entry_ratings = timeline.filter("counts = 0").select(
        *PARTICIPANT_KEY,
        col("sent_at").alias("entered_at"),
        "prior_submissions",
        (rules.initial + col("gained")).alias("entry_total"),
    )
    entry_ratings = materialize(entry_ratings)
    contest_means = entry_ratings.groupBy("competition_id").agg(
        avg("entry_total").alias("field_mean")
    )
    return skew_join(entry_ratings, contest_means, ["competition_id"])


def find_top_users_per_category(
    submissions: DataFrame, k: int = 5, rules: RatingRules = RATING_RULES
) -> DataFrame:
    """Return the k highest-rated users per category, with ratings computed per category."""
    ratings = _aggregate_ratings(
        submissions.filter("category IS NOT NULL"), ["category", "user_id"], rules
    )
    top_users = top_k(ratings, ["category"], [Descending("rating"), "user_id"], k)
    return top_users.select("category", "rank", "user_id", "submissions", "rating")


def _compute_contest_outcomes(contests: DataFrame) -> DataFrame:
    """Return each participant's `week`, opponent count (`others`) and fraction beaten (`actual`)."""
    solved_count = count_distinct(when(is_passed(), col("problem_id")))
    results = materialize(
        contests.dropna(subset=list(PARTICIPANT_KEY))
        .groupBy(*PARTICIPANT_KEY)
        .agg(solved_count.alias("solved"), F.min("sent_at").alias("sent_at"))
    )
    # Pre-aggregate so the windows process one row per solved count instead of one per participant.
    score_key = ["competition_id", "solved"]
    contest_window = Window.partitionBy("competition_id")
    cumulative_count = F.sum("tied").over(contest_window.orderBy("solved"))
    score_groups = (
        results.groupBy(*score_key)
        .agg(count("*").alias("tied"), F.min(week_start("sent_at")).alias("week"))
        .select(
            *score_key,
            F.min("week").over(contest_window).alias("week"),
            (F.sum("tied").over(contest_window) - 1).alias("others"),
            (cumulative_count - expr("(tied + 1) / 2")).alias("beaten"),
        )
        .filter("others > 0")
    )
    outcomes = skew_join(results, score_groups, score_key)
    return outcomes.selectExpr(
        *PARTICIPANT_KEY, "others", "beaten / others AS actual", "week"
    )


def compute_head_to_head_elo(
    contests: DataFrame, rules: RatingRules = RATING_RULES
) -> DataFrame:
    """Compute Elo ratings, updated weekly from each participant's results against their opponents.

    Weeks run sequentially because each depends on earlier ones; a week's competitions are rated
    together. Each week shuffles and writes only the ratings of that week's participants.
    """
    outcomes = materialize(_compute_contest_outcomes(contests), partition_by=["week"])
    weeks = sorted(row.week for row in outcomes.select("week").distinct().collect())
    expected_score = "1 / (1 + pow(10, ((field_total - elo) / others - elo) / 400))"
    merge_exprs = {
        **sum_aggregates("competitions"),
        "weeks": "int(sum(weeks))",
        **last_by_aggregates(["week"], "elo"),
    }
    spark = contests.sparkSession
    ratings = KeyedTable(
        spark,
        new_scratch_path(spark),
        ["user_id"],
        merge_exprs,
        (),
        _COMPACTION_INTERVAL_WEEKS,
        False,
    )
    schema_template = outcomes.selectExpr(
        "user_id", "week", "0L AS competitions", "0 AS weeks", "0D AS elo"
    )
    ratings.upsert("start", schema_template.limit(0))

    def upsert_weekly_ratings(week_outcomes: DataFrame, load_id: str) -> None:
        user_ids = week_outcomes.select("user_id").distinct()
        prior_ratings = ratings.read(
            lambda stored: stored.join(user_ids, "user_id", "left_semi")
        )
        participants = skew_join(
            week_outcomes, prior_ratings.select("user_id", "elo"), ["user_id"], "left"
        )
        participants = materialize(participants.fillna({"elo": rules.initial}))
        elo_totals = participants.groupBy("competition_id").agg(
            F.sum("elo").alias("field_total")
        )
        updates = (
            skew_join(participants, elo_totals, ["competition_id"])
            .groupBy("user_id", "week")
            .agg(
                count("*").alias("competitions"),
                lit(1).alias("weeks"),
                (
                    F.max("elo") + rules.k * expr(f"avg(actual - {expected_score})")
                ).alias("elo"),
            )
        )
        ratings.upsert(load_id, updates)
        release(participants)

    for week in weeks:
        upsert_weekly_ratings(outcomes.filter(col("week") == week), str(week))
    release(outcomes)
    return ratings.read().drop("week")
