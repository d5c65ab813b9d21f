"""Single-pass approximate aggregations using bounded-size sketches."""

import math

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    percentile_approx,
    xxhash64,
)

from podium.coding.ratings import compute_user_ratings
from podium.functions.scoring import difficulty_level, is_passed
from podium.functions.times import week_start
from podium.rules import RATING_RULES, RatingRules
from podium.session import estimated_bytes, get_shuffle_partitions
from podium.sources.stored import StoredTable

_BYTES_PER_PARTITION = 2**30
_PARTITIONS_PER_MERGE = 256
_MAX_KLL_K = 65_535


def _group_for_partial_merge(df: DataFrame, *keys: Column | str) -> GroupedData:
    """Group by key and by buckets of a few hundred partitions, ahead of a final merge by key."""
    # Each task builds its own sketch per group, so make partitions large but still cheap to retry.
    num_partitions = min(estimated_bytes(df) // _BYTES_PER_PARTITION, 2**31 - 1)
    df = df.coalesce(max(num_partitions, get_shuffle_partitions(df.sparkSession)))
    merge_bucket = expr(f"spark_partition_id() div {_PARTITIONS_PER_MERGE}")
    return df.withColumn("_tasks", merge_bucket).groupBy(*keys, "_tasks")


def build_weekly_user_sketches(
    submissions: DataFrame, log2_registers: int = 14
) -> DataFrame:
    """Build a HyperLogLog sketch of users per category and week (default: max 8 KB, 0.8% error)."""
    # Hash first so that empty ids are counted; the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), log2_registers)
    valid_submissions = submissions.filter(
        "user_id IS NOT NULL AND category IS NOT NULL"
    )
    return (
        _group_for_partial_merge(
            valid_submissions, "category", week_start("sent_at").alias("week_start")
        )
        .agg(count("*").alias("submissions"), sketch.alias("sketch"))
        .groupBy("category", "week_start")
        .agg(
            F.sum("submissions").alias("submissions"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )


def estimate_active_users(submissions: DataFrame, output: str) -> DataFrame:
    """Write the weekly sketches and use them to estimate weekly and cumulative distinct users."""
    table = StoredTable(submissions.sparkSession, output)
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("category").orderBy("week_start")
    )
    return table.replace(build_weekly_user_sketches(submissions)).select(
        "category",
        "week_start",
        "submissions",
        hll_sketch_estimate("sketch").alias("users"),
        hll_sketch_estimate(cumulative_sketch).alias("users_to_date"),
    )


def estimate_runtime_quantiles(
    submissions: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 runtimes of accepted submissions per language and difficulty.

    Each is an observed runtime. The sketch is randomised, so reruns differ within `rank_error`.
    """
    accepted = submissions.filter(is_passed()).filter(
        "runtime > 0 AND language IS NOT NULL"
    )
    # The ranks in a KLL sketch of size k have a standard error of about 1 / k.
    sketch_size = min(math.ceil(8 / rank_error), _MAX_KLL_K)
    merged_sketch = kll_merge_agg_bigint("sketch", sketch_size)
    quantiles = kll_sketch_get_quantile_bigint(merged_sketch, lit([0.5, 0.9, 0.99]))
    return (
        _group_for_partial_merge(
            accepted, "language", difficulty_level().alias("difficulty")
        )
        .agg(
            count("*").alias("n"),
            kll_sketch_agg_bigint("runtime", sketch_size).alias("sketch"),
        )
        .groupBy("language", "difficulty")
        .agg(F.sum("n").alias("submissions"), quantiles.alias("q"))
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def find_heavy_hitters(submissions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the users, problems and competitions with at least `min_share` of all submissions.

    There are no false negatives, no item below half of `min_share` is returned, and the count
    error is less than a quarter of `min_share` times the total.
    """
    # A frequent-items sketch that tracks m items has an error below 3.5 / m of the total.
    max_tracked = math.ceil(16 / min_share)
    k = math.ceil(2 / min_share)
    ids = submissions.selectExpr(
        "stack(3, 'user', user_id, 'problem', problem_id, 'competition', competition_id)"
        " AS (dimension, id)"
    )
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    return (
        _group_for_partial_merge(ids.filter("id IS NOT NULL"), "dimension")
        .agg(
            expr(f"approx_top_k_accumulate(id, {max_tracked}) AS sketch"),
            count("*").alias("n"),
        )
        .groupBy("dimension")
        .agg(expr(top_k_sql).alias("heaviest"), F.sum("n").alias("total_rows"))
        .selectExpr(
            "dimension", "inline(heaviest) AS (item_id, submissions)", "total_rows"
        )
        .filter(col("submissions") >= 0.75 * min_share * col("total_rows"))
    )


def estimate_rating_percentiles(
    submissions: DataFrame,
    rank_error: float = 0.0005,
    rules: RatingRules = RATING_RULES,
) -> DataFrame:
    """Estimate the rating at each percentile from 1 to 99 without a global sort."""
    fractions = expr(
        f"array({', '.join(f'{percentile / 100}D' for percentile in range(1, 100))})"
    )
    cutoffs = percentile_approx("rating", fractions, math.ceil(1 / rank_error))
    return (
        compute_user_ratings(submissions, rules)
        .agg(count("*").alias("users"), cutoffs.alias("cutoffs"))
        .selectExpr("users", "posexplode(cutoffs) AS (index, cutoff)")
        .selectExpr("index + 1 AS percentile", "users", "cutoff")
    )
