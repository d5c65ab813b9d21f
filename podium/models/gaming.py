"""Predict whether an account is gaming the ratings, using moderator verdicts as labels.

Legitimate behavior can resemble any single kind of gaming: strong players are also fast and highly
upvoted. A random forest captures interactions between features, which fixed thresholds cannot.
"""

import uuid

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    log1p,
    percentile_approx,
    when,
)

from podium.coding.moderation import GAMING, get_latest_account_verdicts
from podium.functions.records import SOLUTION
from podium.functions.scoring import is_passed
from podium.functions.times import timestamp_ntz_literal, time_bucket_index
from podium.models.evaluation import area_under_roc, report_metrics
from podium.operators.joins import skew_join
from podium.sources.scratch import materialize
from podium.sources.stored import StoredTable

# Verdicts from this time on are excluded from training and used for evaluation.
HOLDOUT_START = "2024-11-08 00:00:00"

# Rates are smoothed with a pseudocount of five legitimate submissions or one post.
BEHAVIOR_FEATURES = {
    "log_submissions": "ln(submissions)",
    "pass_rate": "(passes + 2.5) / (submissions + 5)",
    "same_minute_share": "(submissions - minutes) / (submissions + 5)",
    "largest_burst": "largest_burst",
    "repeat_pass_share": "repeat_passes / (passes + 5)",
    "most_passes_of_a_problem": "most_passes",
    "outlier_runtime_share": "outlier_runs / (passes + 5)",
    "boldest_speedup": "boldest_speedup",
    "posts_per_pass": "posts / (passes + 5)",
    "repost_share": "(posts - shared_submissions) / (posts + 1)",
    "upvote_surplus": "surplus / (posts + 1)",
    "median_upvote_surplus": "median_surplus",
}


def _aggregate_submission_stats(events: DataFrame) -> DataFrame:
    # Deduplicate submissions: redeliveries and rejudges come from the platform, not the user.
    submissions = materialize(
        events.filter(col("kind") != SOLUTION)
        .groupBy("user_id", "problem_id", "submission_id")
        .agg(
            F.min("sent_at").alias("sent_at"),
            F.max(is_passed()).alias("passed"),
            F.min(when(is_passed() & (col("runtime") > 0), col("runtime"))).alias(
                "runtime"
            ),
        )
    )
    rate_stats = (
        submissions.groupBy("user_id", time_bucket_index("sent_at", 1))
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("submissions"),
            count("*").alias("minutes"),
            F.max("count").alias("largest_burst"),
        )
    )
    passes = submissions.filter("passed").selectExpr(
        "user_id", "problem_id", "ln(runtime) AS time"
    )
    mean_log_runtimes = passes.groupBy("problem_id").agg(
        avg("time").alias("usual_time")
    )
    pass_stats = (
        skew_join(passes, mean_log_runtimes, ["problem_id"], "left")
        .groupBy("user_id", "problem_id")
        .agg(
            count("*").alias("passes"),
            F.expr("count_if(usual_time - time > 2)").alias("outliers"),
            F.expr("max(usual_time - time)").alias("speedup"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("passes").alias("passes"),
            F.expr("sum(passes - 1)").alias("repeat_passes"),
            F.max("passes").alias("most_passes"),
            F.sum("outliers").alias("outlier_runs"),
            F.max("speedup").alias("boldest_speedup"),
        )
    )
    return rate_stats.join(pass_stats, "user_id", "left")


def _aggregate_post_stats(events: DataFrame) -> DataFrame:
    posts = events.filter((col("kind") == SOLUTION) & (col("upvotes") >= 0))
    posts = materialize(
        posts.select("user_id", "submission_id", "sent_at", "upvotes").distinct()
    )
    log_upvotes = log1p("upvotes")
    return (
        posts.withColumn("surplus", log_upvotes - posts.agg(avg(log_upvotes)).scalar())
        .groupBy("user_id")
        .agg(
            count("*").alias("posts"),
            count_distinct("submission_id").alias("shared_submissions"),
            F.sum("surplus").alias("surplus"),
            percentile_approx("surplus", 0.5).alias("median_surplus"),
        )
    )


def build_account_features(events: DataFrame) -> DataFrame:
    """Compute `BEHAVIOR_FEATURES` per account: submission rate, resubmissions, runtimes, upvotes."""
    events = events.filter("user_id IS NOT NULL")
    account_stats = (
        _aggregate_submission_stats(events)
        .join(_aggregate_post_stats(events), "user_id", "full")
        .fillna(0)
    )
    feature_exprs = (
        f"coalesce(double({expr}), 0) AS {name}"
        for name, expr in BEHAVIOR_FEATURES.items()
    )
    return account_stats.selectExpr("user_id", *feature_exprs)


def predict_gaming(
    events: DataFrame, reviews: DataFrame, output_dir: str, cutoff: str = HOLDOUT_START
) -> DataFrame:
    """Write each account's gaming `probability` and features to `<output_dir>/predictions`.

    Accounts without a `verdict`, by descending probability, form the moderation queue. Metrics are
    computed on the verdicts at or after `cutoff`, which are flagged `held_out`.
    """
    spark = events.sparkSession
    verdicts = get_latest_account_verdicts(reviews).select(
        "user_id",
        "verdict",
        (col("decided_at") >= timestamp_ntz_literal(cutoff)).alias("held_out"),
    )
    accounts = materialize(
        build_account_features(events).join(verdicts, "user_id", "left").fillna(False)
    )
    label = (col("verdict") == GAMING).cast("int")
    features = array_to_vector(array(*BEHAVIOR_FEATURES))

    # Add one row per class with all-zero features so fitting still works on degenerate data.
    prior_df = spark.range(0, 2, 1, 1).selectExpr(
        "id AS label", *(f"0D AS {name}" for name in BEHAVIOR_FEATURES)
    )
    train_df = accounts.filter("verdict IS NOT NULL AND NOT held_out").select(
        label, *BEHAVIOR_FEATURES
    )
    classifier = RandomForestClassifier(
        numTrees=100, maxDepth=7, minInstancesPerNode=2, seed=0
    )
    model_id = uuid.uuid4().hex
    classifier.fit(prior_df.union(train_df).withColumn("features", features)).save(
        f"{output_dir}/models/{model_id}"
    )
    # Reload the model to drop its training summary, which cannot be serialized to executors.
    model = RandomForestClassificationModel.load(f"{output_dir}/models/{model_id}")

    probability = vector_to_array("probability")[1].alias("probability")
    scored_df = model.transform(accounts.withColumn("features", features))
    scored_df = scored_df.select(
        "user_id", probability, "verdict", "held_out", *BEHAVIOR_FEATURES
    )
    predictions = StoredTable(spark, f"{output_dir}/predictions").replace(
        scored_df, load=model_id
    )
    holdout_df = predictions.filter("held_out").withColumn("label", label)
    report_metrics(area_under_roc(holdout_df, "label", "probability"), output_dir)
    return predictions
