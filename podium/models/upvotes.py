"""Predict how many upvotes a shared solution will get."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, log, when

from podium.functions.scoring import is_passed
from podium.functions.times import timestamp_ntz_literal
from podium.models.evaluation import (
    HOLDOUT_START,
    report_metrics,
    root_mean_squared_error,
)
from podium.models.predictor import Predictor
from podium.operators.joins import skew_join
from podium.sources.scratch import materialize
from podium.sources.stored import StoredTable

UPVOTE_MODEL = Predictor(
    target="log_upvotes",
    binary=False,
    effects={"following": ["user_id"], "interest": ["problem_id"]},
    numbers=["had_passed", "skill", "audience"],
    labels=["difficulty"],
)


def _build_examples(practice: DataFrame, posts: DataFrame) -> DataFrame:
    """Join each post to its submission's features as of the time the post was sent."""
    submissions = practice.groupBy("submission_id").agg(
        F.min("sent_at").alias("first_at"),
        expr("min_by(difficulty, struct(sent_at, seq))").alias("difficulty"),
        F.min(when(is_passed(), col("sent_at"))).alias("passed_at"),
    )
    joined_df = skew_join(
        posts.filter("upvotes >= 0"), submissions, ["submission_id"], "left"
    )
    return joined_df.selectExpr(
        "seq",
        "sent_at",
        "user_id",
        "problem_id",
        "log1p(upvotes) AS log_upvotes",
        "if(first_at <= sent_at, difficulty, NULL) AS difficulty",
        "int(passed_at <= sent_at) AS had_passed",
    )


def _add_history_features(
    examples: DataFrame, history_df: DataFrame, posts: DataFrame
) -> DataFrame:
    """Add the author's smoothed, centered pass rate and the problem's log submission count."""
    skill = (count_if(is_passed()) - count("*") / 2) / (count("*") + 5)
    author_stats = history_df.groupBy("user_id").agg(skill.alias("skill"))
    problem_stats = history_df.groupBy("problem_id").agg(
        log(count("*")).alias("audience")
    )
    examples = skew_join(examples, author_stats, ["user_id"], "left", like=posts)
    return skew_join(examples, problem_stats, ["problem_id"], "left", like=posts)


def predict_upvotes(
    practice: DataFrame, posts: DataFrame, output_dir: str, cutoff: str = HOLDOUT_START
) -> DataFrame:
    """Train on posts sent before `cutoff` and predict ln(1 + upvotes) for the rest."""
    is_train = col("sent_at") < timestamp_ntz_literal(cutoff)
    examples = _add_history_features(
        _build_examples(practice, posts), practice.filter(is_train), posts
    )
    examples = materialize(examples)
    UPVOTE_MODEL.train(examples.filter(is_train), ["user_id", "problem_id"], output_dir)

    scored_df = UPVOTE_MODEL.score(examples.filter(~is_train), output_dir)
    predictions = StoredTable(posts.sparkSession, f"{output_dir}/predictions").replace(
        scored_df.selectExpr(
            "seq", "log_upvotes", "prediction AS predicted", "baseline"
        )
    )
    metrics = predictions.agg(
        count("*").alias("rows"),
        root_mean_squared_error("log_upvotes", "predicted").alias("rmse"),
        root_mean_squared_error("log_upvotes", "baseline").alias("constant_rmse"),
    )
    report_metrics(metrics, output_dir)
    return predictions.drop("baseline")
