"""Scoring rules as column expressions over the standard column names.

Points and ratings are doubles, and totals are floored once, after summing. Preserve the order of
operations below: changing it can shift a score by one point through floating-point rounding.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide, when

from podium.rules import (
    CONTEST_RULES,
    MEDAL_POINTS,
    MEDALS,
    PASSED,
    RATING_RULES,
    TIMED_OUT,
    ContestRules,
    MedalPoints,
    RatingRules,
    Weights,
)


def medal_flags() -> dict[str, Column]:
    """One-hot encode `medal` as 0/1 columns `gold`, `silver` and `bronze`."""
    label = col("medal")
    return {medal.lower(): label.eqNullSafe(medal).cast("int") for medal in MEDALS}


def medal_score(points: MedalPoints = MEDAL_POINTS) -> Column:
    """Sum `gold`, `silver` and `bronze` weighted by the points for `year`; 0 for unlisted years."""
    cases = " ".join(
        f"WHEN {year:d} THEN {gold:d} * gold + {silver:d} * silver + {bronze:d} * bronze"
        for year, (gold, silver, bronze) in points.items()
    )
    return expr(f"CASE year {cases} ELSE 0 END")


def is_passed() -> Column:
    """Check whether `status` exactly matches `PASSED`; never null."""
    return col("status").eqNullSafe(PASSED)


def is_timed_out() -> Column:
    """Check whether `status` exactly matches `TIMED_OUT`; never null."""
    return col("status").eqNullSafe(TIMED_OUT)


def difficulty_level() -> Column:
    """Normalize `difficulty`: keep Easy and Medium, and map everything else to Hard."""
    difficulty = col("difficulty")
    return when(difficulty.isin("Easy", "Medium"), difficulty).otherwise("Hard")


def lookup_weight(column: str, weights: Weights) -> Column:
    """Map the label in `column` to its weight, defaulting to `weights.otherwise`."""
    label = col(column)
    weight = lit(weights.otherwise)
    for name, value in weights.labels.items():
        weight = when(label == name, value).otherwise(weight)
    return weight


def speed_bonus(rules: ContestRules = CONTEST_RULES) -> Column:
    """Return the reward for a short `runtime` minus the `time_taken` penalty, with a minimum of 1.

    The result is null, excluding the row from scoring, if either input is null or runtime is zero.
    """
    reward = 1.0 + try_divide(lit(rules.runtime_reward), col("runtime"))
    bonus = reward - rules.penalty_per_minute * col("time_taken")
    return when(bonus < 1.0, 1.0).otherwise(bonus)


def contest_points(rules: ContestRules = CONTEST_RULES) -> Column:
    """Return the unrounded points for a contest submission."""
    weight = lookup_weight("status", rules.status) * lookup_weight(
        "difficulty", rules.difficulty
    )
    return weight * speed_bonus(rules)


def rating_delta(rules: RatingRules = RATING_RULES) -> Column:
    """Return the rating change for a submission, or null if its runtime is null or zero."""
    weight = lookup_weight("status", rules.status) * lookup_weight(
        "difficulty", rules.difficulty
    )
    return rules.k * weight + try_divide(lit(rules.runtime_reward), col("runtime"))


def sum_upvotes(upvotes: Column | str = "upvotes") -> Column:
    """Sum upvotes as an exact decimal, since a single outlier could overflow a bigint sum."""
    return F.sum(
        (col(upvotes) if isinstance(upvotes, str) else upvotes).cast("decimal(38, 0)")
    )


def try_cast_bigint(upvotes: Column) -> Column:
    """Cast an upvote total to bigint, returning null on overflow."""
    return upvotes.try_cast("bigint")
