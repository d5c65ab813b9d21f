"""Streaming verdict counts. There is no watermark, so late-arriving rows are always counted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, window

from podium.coding.practice import verdict_counts
from podium.functions.scoring import is_passed, is_timed_out
from podium.streaming.runner import upsert_streaming_aggregate


def practice_stats(
    practice_df: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain submission and pass counts per language and category in `<output>/stats`."""
    keys = ["language", "category"]
    counts_df = verdict_counts(practice_df, *keys).withColumn(
        "pass_rate", expr("passed / submissions")
    )
    return upsert_streaming_aggregate(counts_df, keys, output, "stats", interval)


def hourly_verdicts(
    submissions_df: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain pass and timeout counts and mean runtime per event-time hour in `<output>/hours`."""
    keys = ["kind", "hour_start"]
    hourly_df = (
        submissions_df.withColumn(
            "hour_start", window("sent_at", "1 hour").getField("start")
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("submissions"),
            count_if(is_passed()).alias("passed"),
            count_if(is_timed_out()).alias("timed_out"),
            expr("avg(if(runtime > 0, runtime, NULL))").alias("mean_runtime"),
        )
    )
    return upsert_streaming_aggregate(hourly_df, keys, output, "hours", interval)
