"""Sessionization of practice submissions.

Spark's session windows require a watermark, which drops late rows, and send all of a user's rows to
one task. This module accepts arbitrarily late rows and pre-aggregates by time bucket, so a task's
input per user is bounded by the number of time buckets rather than the number of submissions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from podium.functions.scoring import is_passed
from podium.functions.times import calendar_date, time_bucket_index
from podium.sources.stored import DELETED_COL
from podium.streaming.runner import (
    cached,
    open_live_table,
    run_batches,
    build_key_filter,
)

_SESSION_KEYS = ["user_id", "started_at"]
_SESSION_COLS = [*_SESSION_KEYS, "ended_at", "submissions", "passed"]


def _build_partial_sessions(practice_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate by user and gap-sized time bucket, whose rows always share a session."""
    return (
        practice_df.groupBy("user_id", time_bucket_index("sent_at", gap_minutes))
        .agg(
            F.min("sent_at").alias("started_at"),
            F.max("sent_at").alias("ended_at"),
            count("*").alias("submissions"),
            count_if(is_passed()).alias("passed"),
        )
        .select(*_SESSION_COLS)
    )


def _compute_session_changes(
    existing_df: DataFrame, new_df: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return new or extended sessions, plus tombstones for the sessions merged into them."""
    combined_df = existing_df.selectExpr(*_SESSION_COLS, "false AS is_new").union(
        new_df.selectExpr("*", "true")
    )
    user_window = Window.partitionBy("user_id").orderBy("started_at", "is_new")
    gap = expr(f"INTERVAL {gap_minutes:d} MINUTES")
    session_expiry = (
        F.max("ended_at").over(user_window.rowsBetween(Window.unboundedPreceding, -1))
        + gap
    )
    session_window = Window.partitionBy("user_id", "session")
    return (
        combined_df.withColumn(
            "opens", coalesce(col("started_at") > session_expiry, lit(True))
        )
        .withColumn(
            "session", F.max(expr("if(opens, started_at, NULL)")).over(user_window)
        )
        .select(
            *_SESSION_KEYS,
            F.max("ended_at").over(session_window).alias("ended_at"),
            F.sum("submissions").over(session_window).alias("submissions"),
            F.sum("passed").over(session_window).alias("passed"),
            F.max("is_new").over(session_window).alias("changed"),
            "opens",
            "is_new",
        )
        .filter("changed AND (opens OR NOT is_new)")
        .selectExpr(*_SESSION_COLS, f"NOT opens AS {DELETED_COL}")
    )


def practice_sessions(
    practice_df: DataFrame,
    output: str,
    interval: str | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Maintain `<output>/sessions`; inactivity longer than `gap_minutes` starts a new session.

    A late row can bridge two sessions, which are then merged into one. Each batch reads only the
    sessions of its own users, from its earliest date onward.
    """
    # A session with a given start can only grow or be merged away, so the max is the latest value.
    merge_exprs = {
        name: f"max({name})"
        for name in ("ended_at", "submissions", "passed", DELETED_COL)
    }
    # Parquet predicate pushdown works on dates, but not on TIMESTAMP_NTZ columns.
    merge_exprs["open_until"] = (
        f"date(max(ended_at) + INTERVAL {gap_minutes:d} MINUTES)"
    )
    table = open_live_table(
        practice_df.sparkSession,
        f"{output}/sessions",
        _SESSION_KEYS,
        merge_exprs,
        ["open_until"],
        ["user_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_build_partial_sessions(batch_df, gap_minutes)) as new_df:
            existing_df = new_df.limit(0)
            if table.loads():
                min_date = new_df.agg(F.min(calendar_date("started_at"))).first()[0]
                is_open = col("open_until") >= min_date
                user_filter = build_key_filter(new_df, ["user_id"])
                existing_df = table.read(lambda df: user_filter(df.filter(is_open)))
            table.upsert(
                str(batch_id),
                _compute_session_changes(existing_df, new_df, gap_minutes),
            )

    valid_df = practice_df.filter("user_id IS NOT NULL").select(
        "user_id", "sent_at", "status"
    )
    run_batches(valid_df, process_batch, output, interval)
    return table.read().select(*_SESSION_COLS)
