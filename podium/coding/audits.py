"""Audits of shared solutions, topic delivery and accounts that the reports do not cover."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    expr,
    greatest,
    try_divide,
    when,
)

from podium.coding.events import decode_messages
from podium.functions import records
from podium.functions.scoring import is_passed, sum_upvotes
from podium.functions.times import time_bucket_index
from podium.operators.joins import flag_matches, skew_join
from podium.sources.brokers import TOPICS, Topics
from podium.sources.scratch import materialize


def audit_solution_links(practice: DataFrame, posts: DataFrame) -> DataFrame:
    """Validate each post against the practice submission it references and report a `finding`."""
    join_keys = ["submission_id", "user_id", "problem_id"]
    practice = practice.select("seq", *join_keys, "status")
    referenced = skew_join(
        practice, posts.select(join_keys[0]).distinct(), join_keys[:1], "left_semi"
    )
    verdicts = materialize(
        referenced.groupBy(*join_keys).agg(F.max(is_passed()).alias("passed"))
    )
    flagged = flag_matches(posts, verdicts, known=join_keys[:1], own=join_keys[:2])
    finding_sql = """CASE
        WHEN NOT known THEN 'unknown_submission'
        WHEN NOT own THEN 'other_author'
        WHEN passed IS NULL THEN 'other_problem'
        WHEN NOT passed THEN 'not_passed'
        ELSE 'ok' END"""
    return skew_join(flagged, verdicts, join_keys, "left", like=posts).selectExpr(
        "seq", "user_id", "submission_id", "upvotes", f"{finding_sql} AS finding"
    )


def audit_topic_delivery(messages: DataFrame, topics: Topics = TOPICS) -> DataFrame:
    """Find submissions that are misrouted or whose dedicated and shared topic counts differ."""
    tag, topic = col("tag"), col("topic")
    dedicated_topic = when(tag == records.PROBLEM, topics.problems).otherwise(
        topics.competitions
    )
    is_dedicated = topic == dedicated_topic
    is_shared = topic == topics.users
    return (
        decode_messages(messages)
        .filter(
            tag.isin(records.PROBLEM, records.COMPETITION)
            & records.structure_error().isNull()
        )
        .groupBy(
            tag.alias("kind"), records.field("submission_id").alias("submission_id")
        )
        .agg(
            count_if(is_dedicated).alias("own_copies"),
            count_if(is_shared).alias("user_copies"),
            count_if(~is_dedicated & ~is_shared).alias("stray_copies"),
        )
        .filter("own_copies != user_copies OR stray_copies > 0")
    )


@dataclass(frozen=True)
class AbuseThresholds:
    """Thresholds that separate normal use from suspected abuse."""

    burst_minutes: int = 10
    burst_submissions: int = 10
    repeat_pass_share: float = 0.5
    fastest_plausible_ms: int = 20
    instant_share: float = 0.1
    unearned_upvote_share: float = 0.5
    # Smoothing: a pseudocount of legitimate submissions or upvotes added to each denominator.
    benefit_of_doubt: int = 10


def _compute_submission_stats(
    submissions: DataFrame, thresholds: AbuseThresholds
) -> DataFrame:
    # Deduplicate submissions, since redelivery and rejudging are caused by the platform.
    deduplicated = materialize(
        submissions.filter("user_id IS NOT NULL AND submission_id IS NOT NULL")
        .groupBy("user_id", "competition_id", "problem_id", "submission_id")
        .agg(
            F.min("sent_at").alias("sent_at"),
            F.max(is_passed()).alias("passed"),
            F.min(expr("if(runtime > 0, runtime, NULL)")).alias("runtime"),
        )
    )
    burst_stats = (
        deduplicated.groupBy(
            "user_id", time_bucket_index("sent_at", thresholds.burst_minutes)
        )
        .count()
        .groupBy("user_id")
        .agg(F.sum("count").alias("submissions"), F.max("count").alias("largest_burst"))
    )
    outcome_stats = (
        deduplicated.groupBy("user_id", "competition_id", "problem_id")
        .agg(
            expr("count_if(passed AND problem_id IS NOT NULL)").alias("passes"),
            count_if(col("runtime") < thresholds.fastest_plausible_ms).alias("instant"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("passes").alias("passes"),
            expr("sum(greatest(passes - 1, 0))").alias("repeat_passes"),
            F.sum("instant").alias("instant_runs"),
        )
    )
    return burst_stats.join(outcome_stats, "user_id")


def find_suspicious_accounts(
    submissions: DataFrame,
    posts: DataFrame,
    thresholds: AbuseThresholds = AbuseThresholds(),
) -> DataFrame:
    """Return accounts suspected of abuse, with supporting metrics and `reasons`.

    Every submission changes a rating, which rewards bursts (`pace`) and resubmitting solved
    problems (`resubmission`). The runtime reward is unbounded (`runtime`), and upvotes count even
    on posts that do not match the author's own passed submission (`upvotes`). `severity` is the
    largest ratio of a metric to its threshold; an account is flagged if it exceeds 1.
    """
    practice = submissions.filter(col("kind") == records.PROBLEM)
    unearned_upvotes = expr("if(finding != 'ok', upvotes, 0)")
    upvote_stats = (
        audit_solution_links(
            practice, posts.filter("user_id IS NOT NULL AND upvotes > 0")
        )
        .groupBy("user_id")
        .agg(
            sum_upvotes().cast("double").alias("upvotes"),
            expr("count_if(finding != 'ok')").alias("unearned_posts"),
            sum_upvotes(unearned_upvotes).cast("double").alias("unearned_upvotes"),
        )
    )

    def smoothed_share(numerator: str, denominator: str):
        return try_divide(
            col(numerator), col(denominator) + thresholds.benefit_of_doubt
        )

    unearned_share = when(
        col("unearned_posts") > 1, smoothed_share("unearned_upvotes", "upvotes")
    )
    ratios = {
        "pace": col("largest_burst") / thresholds.burst_submissions,
        "resubmission": smoothed_share("repeat_passes", "passes")
        / thresholds.repeat_pass_share,
        "runtime": smoothed_share("instant_runs", "submissions")
        / thresholds.instant_share,
        "upvotes": unearned_share / thresholds.unearned_upvote_share,
    }
    reasons = concat_ws(",", *(when(ratio > 1, name) for name, ratio in ratios.items()))
    return (
        _compute_submission_stats(submissions, thresholds)
        .join(upvote_stats, "user_id", "full")
        .fillna(0)
        .withColumns({"reasons": reasons, "severity": greatest(*ratios.values())})
        .filter("severity > 1")
    )
