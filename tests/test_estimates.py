"""Test that sketch estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from podium.plans import coding
from podium.plans.shared_sql import ARCHIVE
from tests import made_up
from tests.helpers import fetch_sql_rows, collect_rows


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a dataset whose user and runtime cardinalities exceed every sketch's capacity."""
    common_fields = {"category": "Graphs", "language": "Go", "status": "Passed"}
    rows = [
        {
            **common_fields,
            "user_id": f"u_{n if n % 3 else n % 480}",
            "runtime": 1 + n * 7919 % 60_013,
        }
        for n in range(120_000)
    ]
    return made_up.write_tables(
        tmp_path_factory.mktemp("crowded"), practice_submissions=rows
    )


@pytest.fixture(params=["medium_dir", "crowded_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantile(
    estimate: int, sorted_values: list[int], probability: float, rank_error: float
) -> None:
    num_below = bisect_left(sorted_values, estimate)
    num_at_or_below = bisect_right(sorted_values, estimate)
    assert num_below < num_at_or_below
    assert num_below <= (probability + rank_error) * len(sorted_values) + 1
    assert num_at_or_below >= (probability - rank_error) * len(sorted_values) - 1


def test_active_users(spark, data_dir):
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(coding.approx_active_users(spark, data_dir))
    }
    exact_rows = fetch_sql_rows(
        data_dir,
        f"""WITH {ARCHIVE} SELECT category, date_trunc('week', sent_at)::DATE, list(user_id)
        FROM submissions WHERE user_id IS NOT NULL AND category IS NOT NULL
        GROUP BY ALL ORDER BY 2""",
    )
    assert len(estimates) == len(exact_rows)
    cumulative_users = defaultdict(set)
    for category, week, users in exact_rows:
        cumulative_users[category].update(users)
        submission_count, *distinct_counts = estimates[category, week]
        assert submission_count == len(users)
        assert distinct_counts == pytest.approx(
            [len(set(users)), len(cumulative_users[category])], rel=0.03, abs=1
        )


def test_runtime_quantiles(spark, data_dir):
    result = collect_rows(coding.approx_runtime_quantiles(spark, data_dir))
    estimates = {row[:2]: row[2:] for row in result}
    exact_rows = fetch_sql_rows(
        data_dir,
        f"""WITH {ARCHIVE}
        SELECT language, if(difficulty IN ('Easy', 'Medium'), difficulty, 'Hard'),
            list(runtime ORDER BY runtime)
        FROM submissions WHERE status = 'Passed' AND runtime > 0 AND language IS NOT NULL
        GROUP BY ALL""",
    )
    assert len(result) == len(exact_rows)
    for language, difficulty, runtimes in exact_rows:
        count, *quantiles = estimates[language, difficulty]
        assert count == len(runtimes) and quantiles == sorted(quantiles)
        for estimate, probability in zip(quantiles, (0.5, 0.9, 0.99)):
            assert_quantile(estimate, runtimes, probability, 0.001)


def test_heavy_submitters(spark, data_dir):
    result = collect_rows(coding.approx_heavy_submitters(spark, data_dir))
    for dimension in ("user", "problem", "competition"):
        ids = fetch_sql_rows(
            data_dir, f"WITH {ARCHIVE} SELECT {dimension}_id FROM submissions"
        )
        exact_counts = Counter(item for (item,) in ids if item is not None)
        total = exact_counts.total()
        heavy_hitters = {row[1]: row[2:] for row in result if row[0] == dimension}
        assert {
            item for item, count in exact_counts.items() if count >= 0.002 * total
        } <= set(heavy_hitters)
        for item, (estimate, total_rows) in heavy_hitters.items():
            assert total_rows == total and exact_counts[item] >= 0.001 * total
            assert abs(estimate - exact_counts[item]) <= 0.0005 * total


def test_rating_cutoffs(spark, data_dir):
    result = sorted(collect_rows(coding.approx_rating_cutoffs(spark, data_dir)))
    ratings = sorted(
        r
        for (r,) in fetch_sql_rows(
            data_dir, f"WITH {ARCHIVE} SELECT rating FROM ratings"
        )
    )
    assert [row[0] for row in result] == (list(range(1, 100)) if ratings else [])
    assert [row[2] for row in result] == sorted(row[2] for row in result)
    for percentile, user_count, cutoff in result:
        assert user_count == len(ratings)
        assert_quantile(cutoff, ratings, percentile / 100, 0.0005)
