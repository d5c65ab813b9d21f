"""Cluster users into segments by the categories they practise."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from podium.concurrency import run_concurrently
from podium.operators.joins import skew_join
from podium.sources.scratch import materialize, materialize_and_measure
from podium.sources.stored import StoredTable


def _build_user_profiles(
    counts: DataFrame, categories: DataFrame, num_categories: int
) -> DataFrame:
    """Return each user's `submissions` count and `profile`, an array of shares by category."""
    shares_expr = f"transform(sequence(1, {num_categories}), i -> coalesce(counts[i], 0) / submissions)"
    return (
        skew_join(counts, categories, ["category"])
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("submissions"),
            map_from_entries(collect_list(struct("index", "count"))).alias("counts"),
        )
        .selectExpr("user_id", "submissions", f"{shares_expr} AS profile")
    )


def _cluster_profiles(profiles: DataFrame, k: int, num_runs: int) -> DataFrame:
    """Cluster with the best of several k-means runs, as one often ends in a poor local optimum."""
    features_df = profiles.withColumn("features", array_to_vector("profile"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=k, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment"
        ).fit(features_df)

    models = run_concurrently(profiles.sparkSession, fit, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def _fill_empty_segments(users: DataFrame, k: int) -> DataFrame:
    """Fill each segment k-means left empty with one profile from a segment that has several."""
    while True:
        users, assigned_segments = materialize_and_measure(
            users, collect_set("segment")
        )
        empty_segments = set(range(k)) - set(assigned_segments)
        if not empty_segments:
            return users
        profile_bounds = users.groupBy("segment").agg(
            F.min("profile").alias("lowest"), F.max("profile").alias("highest")
        )
        source_segment = (
            profile_bounds.filter("lowest != highest").orderBy("segment").first()
        )
        if source_segment is None:
            return users
        should_reassign = col("profile") == lit(source_segment.highest)
        users = users.withColumn(
            "segment",
            when(should_reassign, min(empty_segments)).otherwise(col("segment")),
        )


def _compute_segment_means(users: DataFrame, categories: DataFrame) -> DataFrame:
    shares = users.select("segment", posexplode("profile").alias("place", "share"))
    sorted_entries = sort_array(collect_list(struct("category", "share")))
    return (
        shares.groupBy("segment", (col("place") + 1).alias("index"))
        .agg(avg("share").alias("share"), count("*").alias("size"))
        .join(categories, "index")
        .groupBy("segment", "size")
        .agg(map_from_entries(sorted_entries).alias("mean_profile"))
    )


def user_segments(
    practice: DataFrame, output_dir: str, k: int = 6, num_runs: int = 4
) -> DataFrame:
    """Return each user's `segment` and Euclidean `distance` from its centroid.

    The size and centroid (`mean_profile`) of each segment are written to `<output_dir>/segments`.
    """
    group_keys = ["user_id", "category"]
    counts = materialize(
        practice.dropna(subset=group_keys).groupBy(*group_keys).count()
    )
    category_index = row_number().over(Window.orderBy("category"))
    categories, num_categories = materialize_and_measure(
        counts.select("category").distinct().withColumn("index", category_index),
        count("*"),
    )
    profiles = materialize(_build_user_profiles(counts, categories, num_categories))
    if num_categories:
        users = _fill_empty_segments(_cluster_profiles(profiles, k, num_runs), k)
    else:
        users = profiles.withColumn("segment", lit(0))

    table = StoredTable(practice.sparkSession, f"{output_dir}/segments")
    segments = table.replace(_compute_segment_means(users, categories))
    squared_diffs = (
        "zip_with(profile, map_values(mean_profile), (own, mean) -> pow(own - mean, 2))"
    )
    distance_expr = f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance"
    joined_df = skew_join(users, segments, ["segment"])
    return joined_df.selectExpr("user_id", "submissions", "segment", distance_expr)
