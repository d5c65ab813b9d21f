"""Streaming jobs that replay the archived tables. Each returns its final output table."""

from pyspark.sql import DataFrame, SparkSession

from podium.coding.data import Archive
from podium.games.data import Games
from podium.sources.scratch import new_output_path
from podium.sources.streams import stream_table
from podium.streaming import leaderboards, sessions, statistics, users


def _build_stream_args(
    spark: SparkSession, data_dir: str, output: str
) -> tuple[Archive, str]:
    output = output or new_output_path(spark, "live")
    return Archive.stream(spark, data_dir, output), output


def stream_practice_stats(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Maintain running submission and pass counts per language and category."""
    streams, output = _build_stream_args(spark, data_dir, output)
    return statistics.practice_stats(streams.practice, output)


def stream_hourly_verdicts(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Count passed and timed-out submissions in hourly event-time windows."""
    streams, output = _build_stream_args(spark, data_dir, output)
    return statistics.hourly_verdicts(streams.submissions, output)


def stream_live_leaderboard(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Update the leaderboard incrementally as contest submissions arrive."""
    streams, output = _build_stream_args(spark, data_dir, output)
    return leaderboards.live_leaderboard(streams.contests, output)


def stream_rejudged_leaderboard(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Maintain a leaderboard that scores each submission by its latest verdict."""
    streams, output = _build_stream_args(spark, data_dir, output)
    return leaderboards.rejudged_leaderboard(streams.contests, output)


def stream_medal_standings(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Update the top three athletes per sport as medal records arrive."""
    output = output or new_output_path(spark, "live")
    medal_stream = stream_table(spark, data_dir, "medals", output)
    return leaderboards.medal_standings(
        Games.load(spark, data_dir), medal_stream, output
    )


def stream_user_stats(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Maintain each user's upvotes and rating from a combined stream of submissions and posts."""
    streams, output = _build_stream_args(spark, data_dir, output)
    return users.user_stats(streams.submissions, streams.posts, output)


def stream_deduplicated_ratings(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Maintain user ratings, deduplicating redelivered submissions."""
    streams, output = _build_stream_args(spark, data_dir, output)
    return users.deduplicated_ratings(streams.submissions, output)


def stream_verified_upvotes(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Sum upvotes only for posts that reference the author's own recently passed submission."""
    streams, output = _build_stream_args(spark, data_dir, output)
    return users.verified_upvotes(streams.practice, streams.posts, output)


def stream_practice_sessions(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Group each user's practice submissions into session windows."""
    streams, output = _build_stream_args(spark, data_dir, output)
    return sessions.practice_sessions(streams.practice, output)
