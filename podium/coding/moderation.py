"""Moderation verdicts and their effect on competition standings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, lower, max_by, when

from podium.coding.contests import PARTICIPANT_KEY, compute_competition_totals
from podium.functions.records import COMPETITION
from podium.operators.joins import skew_join
from podium.operators.slices import Descending
from podium.operators.windows import running, sliced_window
from podium.rules import CONTEST_RULES, ContestRules

GAMING, CLEARED = "gaming", "cleared"


def get_latest_account_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the `verdict` of the latest conclusive review for each reviewed account.

    Outcomes are matched case-insensitively. `disputed` flags accounts with conflicting verdicts.
    An account with only inconclusive reviews has a null `verdict` and `decided_at`.
    """
    outcome = lower("outcome")
    verdict = when(outcome.isin(GAMING, CLEARED), outcome)
    order_key = when(verdict.isNotNull(), col("review_id"))
    return (
        reviews.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            max_by(verdict, order_key).alias("verdict"),
            max_by("decided_at", order_key).alias("decided_at"),
            count("*").alias("reviews"),
            (~F.min(verdict).eqNullSafe(F.max(verdict))).alias("disputed"),
        )
    )


def fair_play_standings(
    events: DataFrame, reviews: DataFrame, rules: ContestRules = CONTEST_RULES
) -> DataFrame:
    """Compute each participant's `rank` by points, and a `fair_rank` excluding gaming accounts.

    Ties share a rank. `disqualified` accounts have a null fair rank; unreviewed ones are eligible.
    """
    totals = compute_competition_totals(
        events.filter(col("kind") == COMPETITION), rules
    )
    disqualified = get_latest_account_verdicts(reviews).filter(col("verdict") == GAMING)
    with_verdicts = skew_join(
        totals.select(*PARTICIPANT_KEY, "points"),
        disqualified["user_id", "verdict"],
        ["user_id"],
        "left",
    )
    competition_keys = ["competition_id"]
    tie_keys = ["competition_id", "points"]
    one = lit(1)
    eligible_flag = isnull("verdict").cast("int")
    running_counts = sliced_window(
        with_verdicts,
        ["competition_id", Descending("points"), "user_id"],
        place=running(F.sum, one, competition_keys),
        place_in_tie=running(F.sum, one, tie_keys),
        fair_place=running(F.sum, eligible_flag, competition_keys),
        fair_place_in_tie=running(F.sum, eligible_flag, tie_keys),
    )
    return running_counts.selectExpr(
        *PARTICIPANT_KEY,
        "points",
        "place - place_in_tie + 1 AS rank",
        "verdict IS NOT NULL AS disqualified",
        "if(verdict IS NULL, fair_place - fair_place_in_tie + 1, NULL) AS fair_rank",
    )
