"""Streaming user ratings and upvotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    floor,
    lit,
    zeroifnull,
)

from podium.coding.ratings import compute_rating_deltas, rating_merge_exprs
from podium.coding.users import filter_valid_posts
from podium.functions.scoring import is_passed, try_cast_bigint, sum_upvotes
from podium.functions.times import calendar_date
from podium.operators.joins import skew_join
from podium.rules import RATING_RULES, RatingRules
from podium.sources.stored import DELETED_COL
from podium.streaming.runner import (
    cached,
    finish_replay,
    upsert_streaming_aggregate,
    open_live_table,
    run_batches,
    build_key_filter,
)

_SUBMISSION_KEYS = ["user_id", "submission_id"]
_SUBMISSION_DAY_KEYS = [*_SUBMISSION_KEYS, "day"]
_POST_COLS = ["seq", *_SUBMISSION_DAY_KEYS, "sent_at", "upvotes"]


def user_stats(
    submissions_df: DataFrame,
    posts_df: DataFrame,
    output: str,
    interval: str | None = None,
    rules: RatingRules = RATING_RULES,
) -> DataFrame:
    """Maintain upvotes and rating per user in `<output>/users`; each is null until first earned."""
    deltas_df = compute_rating_deltas(submissions_df, rules).select("user_id", "delta")
    upvotes_df = filter_valid_posts(posts_df).select("user_id", "upvotes")
    user_stats_df = (
        deltas_df.unionByName(upvotes_df, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            count("delta").alias("submissions"),
            count("upvotes").alias("posts"),
            try_cast_bigint(sum_upvotes()).alias("upvotes"),
            (rules.initial + F.sum("delta")).alias("total"),
        )
        .withColumn("rating", floor("total"))
    )
    return upsert_streaming_aggregate(
        user_stats_df, ["user_id"], output, "users", interval
    )


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate an update-mode stream, emitting each row in the batch where it first appears.

    `dropDuplicates` would send all duplicates of a row to one task; partial aggregation combines
    them before the shuffle. In a stream, `current_timestamp` is the batch timestamp and is stable
    across replays.
    """
    grouped = stream_df.withColumn("_batch", current_timestamp()).groupBy(
        *stream_df.columns
    )
    is_new = F.min("_batch") == F.max("_batch")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").drop("_is_new")


def deduplicated_ratings(
    submissions_df: DataFrame,
    output: str,
    interval: str | None = None,
    rules: RatingRules = RATING_RULES,
) -> DataFrame:
    """Maintain `<output>/ratings`, deduplicating submissions however late the duplicates arrive."""
    spark = submissions_df.sparkSession
    table = open_live_table(
        spark, f"{output}/ratings", ["user_id"], rating_merge_exprs(rules)
    )
    dedup_cols = [
        "kind",
        "user_id",
        "submission_id",
        "sent_at",
        "status",
        "difficulty",
        "runtime",
    ]
    valid_df = submissions_df.filter("submission_id IS NOT NULL").select(*dedup_cols)
    deltas_df = compute_rating_deltas(_deduplicate_stream(valid_df), rules)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(str(batch_id), batch_df):
            finish_replay(batch_df)

    run_batches(
        deltas_df.selectExpr("user_id", "1 AS submissions", "delta"),
        upsert_batch,
        output,
        interval,
    )
    return table.read().drop("delta")


def _filter_verified_posts(posts_df: DataFrame, passes_df: DataFrame) -> DataFrame:
    """Return the posts whose submission passed within the preceding 24 hours.

    This holds if and only if the first pass on the post's day is early enough or the last pass on
    the previous day is late enough. Each post therefore joins to at most two rows, regardless of
    how often its submission passed.
    """
    exploded_df = posts_df.withColumn("day", expr("explode(array(day, day - 1))"))
    return (
        skew_join(exploded_df, passes_df, _SUBMISSION_DAY_KEYS)
        .filter("first_at <= sent_at AND last_at >= sent_at - INTERVAL 24 HOURS")
        .withColumn("day", calendar_date("sent_at"))
        .select(*_POST_COLS)
        .distinct()
    )


def verified_upvotes(
    practice_df: DataFrame,
    posts_df: DataFrame,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Count upvotes only for posts of the author's own submission, passed in the prior 24 hours.

    Each verified post is appended once to `<output>/verified`. Passes and posts may arrive in any
    order and arbitrarily late: they are buffered in `<output>/passes` and `<output>/waiting`, from
    which each batch reads only its own submissions and date range. A stream-stream join would
    match every duplicate of a post with every pass.
    """
    spark = practice_df.sparkSession
    pass_time_exprs = {"first_at": "min(first_at)", "last_at": "max(last_at)"}
    layout = {"sorted_by": ["day"], "found_by": _SUBMISSION_KEYS}
    passes_table = open_live_table(
        spark, f"{output}/passes", _SUBMISSION_DAY_KEYS, pass_time_exprs, **layout
    )
    pending_table = open_live_table(
        spark,
        f"{output}/waiting",
        _POST_COLS,
        {DELETED_COL: f"max({DELETED_COL})"},
        **layout,
    )
    verified_table = open_live_table(
        spark, f"{output}/verified", _POST_COLS, {"batch_id": "min(batch_id)"}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load = str(batch_id)
        if load in pending_table.loads():
            return
        with cached(batch_df):
            start_date, end_date = batch_df.selectExpr(
                "min(day) - 1", "max(day) + 1"
            ).first()
            submission_filter = build_key_filter(batch_df, _SUBMISSION_KEYS)

            def filter_candidates(df: DataFrame) -> DataFrame:
                return submission_filter(
                    df.filter(col("day").between(lit(start_date), lit(end_date)))
                )

            passes_table.upsert(load, batch_df.filter("seq IS NULL"))
            new_posts_df = batch_df.filter("seq IS NOT NULL").selectExpr(
                *_POST_COLS, f"false AS {DELETED_COL}"
            )
            matched_df = _filter_verified_posts(
                pending_table.preview(new_posts_df, filter_candidates),
                passes_table.read(filter_candidates),
            )
            with cached(matched_df):
                if not matched_df.isEmpty() or not verified_table.loads():
                    verified_table.upsert(
                        load, matched_df.withColumn("batch_id", lit(batch_id))
                    )
                tombstones_df = matched_df.withColumn(DELETED_COL, lit(True))
                pending_table.upsert(load, new_posts_df.unionByName(tombstones_df))

    passes_df = (
        practice_df.filter(is_passed())
        .withColumn("day", calendar_date("sent_at"))
        .selectExpr(*_SUBMISSION_DAY_KEYS, "sent_at AS first_at", "sent_at AS last_at")
    )
    dated_posts_df = posts_df.withColumn("day", calendar_date("sent_at")).select(
        *_POST_COLS
    )
    events_df = passes_df.unionByName(dated_posts_df, allowMissingColumns=True)
    run_batches(
        events_df.dropna(subset=_SUBMISSION_DAY_KEYS), process_batch, output, interval
    )
    return (
        verified_table.read()
        .groupBy("user_id")
        .agg(
            count("*").alias("verified_posts"),
            try_cast_bigint(zeroifnull(sum_upvotes())).alias("verified_upvotes"),
        )
    )
