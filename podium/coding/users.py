"""User analytics: contributor rankings, profiles, retention cohorts and similarity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    floor,
    lit,
    when,
)

from podium.functions.records import COMPETITION, PROBLEM, SOLUTION
from podium.functions.scoring import (
    is_passed,
    rating_delta,
    try_cast_bigint,
    sum_upvotes,
)
from podium.functions.times import week_start
from podium.operators.ranking import (
    mode_per_group,
    number_rows,
    rank_rows,
    filter_to_extreme,
)
from podium.operators.set_similarity import similar_sets
from podium.rules import RATING_RULES, RatingRules
from podium.sources.scratch import materialize


def filter_valid_posts(posts: DataFrame) -> DataFrame:
    """Keep posts with a non-null author and upvotes. Posts are not validated against submissions."""
    return posts.filter("user_id IS NOT NULL AND upvotes IS NOT NULL")


def _sum_upvotes_by_user(posts: DataFrame) -> DataFrame:
    return (
        filter_valid_posts(posts).groupBy("user_id").agg(sum_upvotes().alias("upvotes"))
    )


def _cast_upvotes_to_bigint(totals: DataFrame) -> DataFrame:
    return totals.withColumn("upvotes", try_cast_bigint(col("upvotes")))


def compute_upvote_totals(posts: DataFrame) -> DataFrame:
    """Sum `upvotes` per contributor. Throughout this module, sums that overflow bigint are null."""
    return _cast_upvotes_to_bigint(_sum_upvotes_by_user(posts))


def best_contributor(posts: DataFrame) -> DataFrame:
    """Return all users tied for the most upvotes, numbered in user id order."""
    top_users = number_rows(
        filter_to_extreme(_sum_upvotes_by_user(posts), F.max, "upvotes"),
        [],
        ["user_id"],
    )
    return _cast_upvotes_to_bigint(top_users).withColumn(
        "position", col("position").cast("int")
    )


def contributor_rankings(posts: DataFrame) -> DataFrame:
    """Rank all contributors by upvotes and include each one's most upvoted post."""
    contributors = (
        filter_valid_posts(posts)
        .groupBy("user_id")
        .agg(
            count("*").alias("posts"),
            sum_upvotes().alias("upvotes"),
            F.max("upvotes").alias("best_upvotes"),
            expr("max_by(problem_id, struct(upvotes, ~seq))").alias("best_problem_id"),
        )
    )
    ranked = _cast_upvotes_to_bigint(
        rank_rows(contributors, [], "upvotes", ["user_id"])
    )
    return ranked.select(
        "user_id", "posts", "upvotes", "rank", "best_upvotes", "best_problem_id"
    )


def user_profiles(
    submissions: DataFrame, posts: DataFrame, rules: RatingRules = RATING_RULES
) -> DataFrame:
    """Build one row per user with practice, contest, contribution and rating metrics."""
    kind = col("kind")
    activity = submissions.unionByName(
        posts.withColumn("kind", lit(SOLUTION)), allowMissingColumns=True
    ).filter("user_id IS NOT NULL")
    solved_problem_id = when((kind == PROBLEM) & is_passed(), col("problem_id"))
    # Scan the archive once, aggregating to the finest grain the profile needs. No row has both a
    # solved problem and a competition, so the two ids share the `subject` column.
    activity_summary = materialize(
        activity.groupBy(
            "user_id",
            "kind",
            coalesce(solved_problem_id, "competition_id").alias("subject"),
            "language",
        ).agg(
            count("*").alias("n"),
            sum_upvotes().alias("upvotes"),
            F.sum(rating_delta(rules)).alias("delta"),
        )
    )

    def count_records(record_kind: str):
        return F.sum(when(kind == record_kind, col("n")).otherwise(0))

    def count_subjects(record_kind: str):
        return count(when(kind == record_kind, col("subject")))

    profiles = (
        activity_summary.groupBy("user_id", "kind", "subject")
        .agg(*(F.sum(name).alias(name) for name in ("n", "upvotes", "delta")))
        .groupBy("user_id")
        .agg(
            count_records(PROBLEM).alias("practice_count"),
            count_records(COMPETITION).alias("contest_count"),
            count_records(SOLUTION).alias("post_count"),
            count_subjects(PROBLEM).alias("solved"),
            count_subjects(COMPETITION).alias("competitions"),
            try_cast_bigint(sum_upvotes()).alias("upvotes"),
            floor(rules.initial + F.sum("delta")).alias("rating"),
        )
    )
    main_languages = mode_per_group(
        activity_summary, ["user_id"], "language", weight=col("n")
    )
    return profiles.join(main_languages, "user_id", "left").selectExpr(
        *profiles.columns[:-1], "language AS main_language", "rating"
    )


def compute_retention_cohorts(submissions: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week.

    A user's set of weeks is bounded by the date range, so map-side aggregation keeps the shuffle
    small even for the most active users.
    """
    activity = submissions.select("user_id", "sent_at").union(
        posts.select("user_id", "sent_at")
    )
    return (
        activity.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(collect_set(week_start("sent_at")).alias("weeks"))
        .selectExpr("array_min(weeks) AS cohort_week", "explode(weeks) AS week")
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS weeks_since")
        )
        .count()
        .withColumn(
            "cohort_users", F.max("count").over(Window.partitionBy("cohort_week"))
        )
        .withColumns(
            {"active_users": col("count"), "retention": expr("count / cohort_users")}
        )
        .drop("count")
    )


def find_similar_solvers(
    practice: DataFrame, threshold: float = 0.6, min_solved: int = 10
) -> DataFrame:
    """Find all user pairs whose solved problems have a Jaccard similarity of at least `threshold`."""
    solved = practice.filter(is_passed())
    pairs = similar_sets(solved, "user_id", "problem_id", threshold, min_solved)
    return pairs.withColumnsRenamed({"owner_a": "user_a", "owner_b": "user_b"})
