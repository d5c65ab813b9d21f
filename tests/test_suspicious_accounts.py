"""Test suspicious account detection on synthetic abuse patterns and benign edge cases."""

from datetime import timedelta

from podium.plans import coding
from tests.helpers import fetch_sql_rows, collect_rows
from tests.made_up import START


def make_user_submissions(
    user_id: str, pause_minutes: float = 60, **overrides
) -> list[dict]:
    return [
        {
            "user_id": user_id,
            "sent_at": START + timedelta(minutes=pause_minutes * i),
            "problem_id": f"p_{i}",
            "submission_id": f"{user_id} {i}",
            "status": "Passed",
            "runtime": 500,
            **overrides,
        }
        for i in range(20)
    ]


def posts(user_id: str, author_id: str) -> list[dict]:
    return [
        {**row, "user_id": user_id, "upvotes": 50}
        for row in make_user_submissions(author_id)[:3]
    ]


def test_flags_each_abuse_pattern_without_false_positives(spark, tables, as_if_large):
    data_dir = tables(
        practice_submissions=[
            *make_user_submissions("diligent"),
            *make_user_submissions("redelivered") * 15,
            *make_user_submissions("judge failed", runtime=0),
            *make_user_submissions("hasty", pause_minutes=0.1),
            *make_user_submissions("farmer", problem_id="p_1"),
            *make_user_submissions(None, pause_minutes=0),
            {"user_id": "all null"},
        ],
        contest_submissions=make_user_submissions(
            "hard-coder", 0.1, competition_id="c_1", runtime=1
        ),
        solution_posts=[*posts("diligent", "diligent"), *posts("copycat", "diligent")],
    )
    flagged_df = coding.suspicious_accounts(spark, data_dir).select(
        "user_id", "reasons"
    )
    assert dict(collect_rows(flagged_df)) == {
        "hasty": "pace",
        "farmer": "resubmission",
        "hard-coder": "pace,runtime",
        "copycat": "upvotes",
    }


def test_flags_small_fraction_of_sample_accounts(spark, medium_dir, empty_dir):
    [(user_count,)] = fetch_sql_rows(
        medium_dir, "SELECT count(DISTINCT user_id) FROM practice_submissions"
    )
    assert 0 < coding.suspicious_accounts(spark, medium_dir).count() < 0.05 * user_count
    assert coding.suspicious_accounts(spark, empty_dir).isEmpty()
