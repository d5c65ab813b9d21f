"""Queries that train a model, save it and run inference."""

from pyspark.sql import DataFrame, SparkSession

from podium.coding.data import Archive
from podium.games.data import Games
from podium.models import gaming, medals, passes, recommendations, segments, upvotes
from podium.sources.schemas import SEASON_TABLES
from podium.sources.scratch import new_output_path
from podium.sources.tables import read_table


def predict_pass(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Predict the pass probability of each practice submission after the training period."""
    output = output or new_output_path(spark, "pass-model")
    return passes.predict_pass(Archive.load(spark, data_dir).practice, output)


def predict_medal(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Predict the medal probability of each entry in the latest Games."""
    output = output or new_output_path(spark, "medal-model")
    return medals.predict_medal(Games.load(spark, data_dir), output)


def predict_upvotes(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Predict log-scaled upvotes for each post after the training period."""
    archive = Archive.load(spark, data_dir)
    output = output or new_output_path(spark, "upvote-model")
    return upvotes.predict_upvotes(archive.practice, archive.posts, output)


def predict_gaming(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Predict the probability of a "gaming" moderation verdict for each account in the season."""
    events_df, reviews_df = (
        read_table(spark, data_dir, name) for name in SEASON_TABLES
    )
    return gaming.predict_gaming(
        events_df, reviews_df, output or new_output_path(spark, "gaming-model")
    )


def recommend_problems(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Recommend ten new practice problems for each user."""
    output = output or new_output_path(spark, "recommendations")
    return recommendations.recommend_problems(
        Archive.load(spark, data_dir).practice, output
    )


def user_segments(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Cluster users into six segments based on their practice categories."""
    output = output or new_output_path(spark, "segments")
    return segments.user_segments(Archive.load(spark, data_dir).practice, output)
