"""Test that models outperform naive baselines on holdout data without label leakage."""

import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from podium.concurrency import run_concurrently
from podium.models.evaluation import HOLDOUT_START
from podium.plans import models
from podium.sources.stored import StoredTable
from tests import made_up
from tests.helpers import fetch_sql_rows, collect_rows, read_json_report

HOLDOUT_CUTOFF = datetime.fromisoformat(HOLDOUT_START)


def test_pass_model_beats_constant_baseline(spark, medium_dir, tmp_path):
    result = collect_rows(models.predict_pass(spark, medium_dir, str(tmp_path)))
    labels_sql = "SELECT seq, if(status = 'Passed', 1, 0) FROM practice_submissions WHERE sent_at"
    assert sorted(row[:2] for row in result) == sorted(
        fetch_sql_rows(medium_dir, f"{labels_sql} >= '{HOLDOUT_CUTOFF}'")
    )

    _, passed, probability = np.array(result).T
    train_pass_rate = np.mean(
        [
            label
            for _, label in fetch_sql_rows(
                medium_dir, f"{labels_sql} < '{HOLDOUT_CUTOFF}'"
            )
        ]
    )
    log_loss, baseline_loss = (
        -np.log(np.where(passed, p, 1 - p)).mean()
        for p in (probability, train_pass_rate)
    )
    assert log_loss <= 0.92 * baseline_loss
    assert read_json_report(tmp_path / "metrics") == [
        pytest.approx(
            {
                "rows": len(result),
                "log_loss": log_loss,
                "constant_log_loss": baseline_loss,
            }
        )
    ]


def test_upvote_model_beats_mean_baseline(spark, medium_dir, tmp_path):
    _, actual, predicted = np.array(
        collect_rows(models.predict_upvotes(spark, medium_dir, str(tmp_path)))
    ).T
    [(train_mean, holdout_count)] = fetch_sql_rows(
        medium_dir,
        f"""SELECT avg(ln(1 + upvotes)) FILTER (sent_at < '{HOLDOUT_CUTOFF}'), count_if(sent_at >= '{HOLDOUT_CUTOFF}')
        FROM solution_posts WHERE upvotes >= 0""",
    )
    rmse, baseline_rmse = (
        np.sqrt(np.mean((actual - estimate) ** 2))
        for estimate in (predicted, train_mean)
    )
    assert rmse <= 0.96 * baseline_rmse
    assert read_json_report(tmp_path / "metrics") == [
        pytest.approx(
            {"rows": holdout_count, "rmse": rmse, "constant_rmse": baseline_rmse}
        )
    ]


def test_medal_model_meets_auc_threshold_and_is_calibrated(spark, medium_dir, tmp_path):
    predictions_df = models.predict_medal(spark, medium_dir, str(tmp_path))
    won, probability = np.array(
        collect_rows(predictions_df.select("won", "probability"))
    ).T
    auc = (
        np.sign(np.subtract.outer(probability[won == 1], probability[won == 0])).mean()
        + 1
    ) / 2
    assert auc >= 0.65
    assert abs(probability.mean() - won.mean()) <= 0.05
    assert read_json_report(tmp_path / "metrics") == [
        pytest.approx({"area_under_roc": auc})
    ]


def perturb_holdout_labels(
    rows_by_table: dict[str, list[dict]], query
) -> dict[str, list[dict]]:
    """Return a copy of the tables with the query's holdout outcomes altered."""
    if query is models.predict_medal:
        return {
            **rows_by_table,
            "medals": [
                row for row in rows_by_table["medals"] if row["year"] in (2012, 2016)
            ],
        }
    table, overrides = "practice_submissions", {"status": "TLE", "runtime": 1}
    if query is models.predict_upvotes:
        table, overrides = "solution_posts", {"upvotes": 1000}
    perturbed_rows = [
        {**row, **overrides} if row["sent_at"] >= HOLDOUT_CUTOFF else row
        for row in rows_by_table[table]
    ]
    return {**rows_by_table, table: perturbed_rows}


@pytest.mark.parametrize(
    "query", [models.predict_pass, models.predict_upvotes, models.predict_medal]
)
def test_edge_case_rows_are_scored_without_label_leakage(
    spark, tables, as_if_large, query
):
    def collect_predictions(data_dir: str) -> dict:
        return {row[:-2]: row[-1] for row in collect_rows(query(spark, data_dir))}

    rows_by_table = made_up.generate_edge_case_tables()
    data_dirs = [
        tables(**rows_by_table),
        tables(**perturb_holdout_labels(rows_by_table, query)),
    ]
    original, perturbed = run_concurrently(spark, collect_predictions, data_dirs)
    assert original and all(map(math.isfinite, original.values()))
    assert query is models.predict_upvotes or all(
        0 < probability < 1 for probability in original.values()
    )
    assert original == pytest.approx(
        {key: perturbed[key] for key in original}, abs=1e-6
    )


def test_rows_are_scored_without_training_data(spark, tables):
    predictions_df = models.predict_pass(
        spark, tables(practice_submissions=[{"sent_at": HOLDOUT_CUTOFF}])
    )
    assert collect_rows(predictions_df) == [(1, 0, pytest.approx(0.5))]


@pytest.mark.parametrize(
    "query",
    [
        models.predict_upvotes,
        models.predict_medal,
        models.predict_gaming,
        models.recommend_problems,
        models.user_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def verify_recommendation_metrics(spark, data_dir, output_dir) -> dict:
    attempted_by_user = defaultdict(set)
    holdout_pairs = set()
    for user, problem, is_train in fetch_sql_rows(
        data_dir,
        f"""SELECT user_id, problem_id, sent_at < '{HOLDOUT_CUTOFF}' FROM practice_submissions
        WHERE user_id IS NOT NULL AND problem_id IS NOT NULL""",
    ):
        (
            attempted_by_user[user].add(problem)
            if is_train
            else holdout_pairs.add((user, problem))
        )
    user_counts = Counter(
        problem for problems in attempted_by_user.values() for problem in problems
    )
    popular_problems = sorted(
        user_counts, key=lambda problem: (-user_counts[problem], problem)
    )

    recommendations = defaultdict(list)
    for user, *item in sorted(
        collect_rows(models.recommend_problems(spark, data_dir, str(output_dir)))
    ):
        recommendations[user].append(item)
    assert set(recommendations) <= set(attempted_by_user)
    hits = Counter(hits=0, most_tried_hits=0)
    for user in attempted_by_user:
        unattempted = [
            problem
            for problem in popular_problems
            if problem not in attempted_by_user[user]
        ]
        ranks, problems, scores = (
            [item[index] for item in recommendations[user]] for index in range(3)
        )
        assert ranks == list(range(1, len(unattempted[:10]) + 1))
        assert len(set(problems) & set(unattempted)) == len(problems)
        assert scores == sorted(scores, reverse=True)
        hits["hits"] += sum((user, problem) in holdout_pairs for problem in problems)
        hits["most_tried_hits"] += sum(
            (user, problem) in holdout_pairs for problem in unattempted[:10]
        )
    assert read_json_report(output_dir / "metrics") == [hits]
    return hits


def test_recommendations_beat_popularity_baseline(spark, medium_dir, tmp_path):
    hits = verify_recommendation_metrics(spark, medium_dir, tmp_path)
    assert hits["hits"] >= 1.1 * hits["most_tried_hits"]


def test_recommends_all_unattempted_problems_when_few_remain(
    spark, awkward_dir, as_if_large, tmp_path
):
    verify_recommendation_metrics(spark, awkward_dir, tmp_path)


def verify_segments(
    spark, data_dir, output_dir
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Validate segments and return user profiles, assignments and distances to all six centroids."""
    counts = defaultdict(Counter)
    for user, category in fetch_sql_rows(
        data_dir, "SELECT user_id, category FROM practice_submissions"
    ):
        if None not in (user, category):
            counts[user][category] += 1
    categories = sorted(set().union(*counts.values()))
    users, submission_counts, segments, distances = zip(
        *collect_rows(models.user_segments(spark, data_dir, str(output_dir)))
    )
    assert dict(zip(users, submission_counts)) == {
        user: category_counts.total() for user, category_counts in counts.items()
    }
    assert set(segments) == set(range(6))

    segments = np.array(segments)
    profiles = np.array(
        [[counts[u][c] / counts[u].total() for c in categories] for u in users]
    )
    assert len(set(zip(map(tuple, profiles), segments))) == len(
        set(map(tuple, profiles))
    )
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(6)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[range(len(users)), segments], abs=1e-9
    )
    for segment, size, centroid in collect_rows(
        StoredTable(spark, f"{output_dir}/segments").read()
    ):
        assert size == (segments == segment).sum()
        assert centroid == pytest.approx(dict(zip(categories, centroids[segment])))
    return profiles, segments, centroid_distances


def test_segments_have_low_within_cluster_variance(spark, medium_dir, tmp_path):
    profiles, segments, centroid_distances = verify_segments(
        spark, medium_dir, tmp_path
    )
    within_cluster_sse = (centroid_distances[range(len(segments)), segments] ** 2).sum()
    assert within_cluster_sse <= 0.75 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert (centroid_distances.argmin(axis=1) == segments).mean() >= 0.95


def test_segmentation_handles_edge_case_rows(spark, awkward_dir, as_if_large, tmp_path):
    verify_segments(spark, awkward_dir, tmp_path)


def test_six_distinct_profiles_yield_six_segments_despite_near_duplicates(
    spark, tables, tmp_path
):
    rows = [{"user_id": f"{c}{n}", "category": c} for c in "abc" for n in range(300)]
    for size in (2000, 2001, 2002):
        rows += [
            {"user_id": f"mostly a {size}", "category": c} for c in "a" * size + "b"
        ]
    verify_segments(spark, tables(practice_submissions=rows), tmp_path)


@pytest.mark.parametrize("users", [1, 3])
def test_single_profile_yields_single_segment(spark, tables, users):
    rows = [{"user_id": str(user), "category": "a"} for user in range(users)]
    segments_df = models.user_segments(spark, tables(practice_submissions=rows))
    assert sorted(collect_rows(segments_df)) == [
        (str(user), 1, 0, 0.0) for user in range(users)
    ]


def test_gaming_model_meets_auc_threshold_on_holdout_verdicts(
    spark, medium_dir, tmp_path
):
    predictions = models.predict_gaming(spark, medium_dir, str(tmp_path)).collect()
    [(active_user_count,)] = fetch_sql_rows(
        medium_dir, "SELECT count(DISTINCT user_id) FROM season_events"
    )
    assert len(predictions) == active_user_count
    gaming_scores, cleared_scores = (
        [
            row.probability
            for row in predictions
            if row.held_out and row.verdict == verdict
        ]
        for verdict in ("gaming", "cleared")
    )
    assert (
        sum(a > b for a in gaming_scores for b in cleared_scores)
        > 0.75 * len(gaming_scores) * len(cleared_scores)
        > 0
    )
