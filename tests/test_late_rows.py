"""Test streaming jobs that read only dates near each batch, using synthetic late data across midnight."""

from datetime import timedelta

from podium.sources.schemas import get_schema
from podium.sources.stored import read_output
from podium.sources.streams import stream_folder
from podium.streaming.sessions import practice_sessions
from podium.streaming.users import verified_upvotes
from tests.helpers import assert_same_rows
from tests.made_up import START, write_rows

MIDNIGHT = START + timedelta(hours=1)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)


def append_and_stream(spark, data_dir, table: str, rows: list[dict]):
    """Add one file to a table's directory and return the table as a streaming DataFrame."""
    write_rows(
        data_dir / table / f"{len(list(data_dir.glob(f'{table}/*')))}.parquet",
        table,
        rows,
    )
    return stream_folder(spark, str(data_dir / table), get_schema(table))


def test_late_row_merges_adjacent_sessions(spark, tmp_path):
    start_time, late_time, end_time = (
        MIDNIGHT + minutes * MINUTE for minutes in (-30, 0, 30)
    )
    next_session_time = end_time + 30 * MINUTE + TICK
    for event_times in ([start_time, end_time, next_session_time], [late_time]):
        rows = [{"user_id": "u", "sent_at": event_time} for event_time in event_times]
        practice_sessions(
            append_and_stream(spark, tmp_path, "practice_submissions", rows),
            str(tmp_path),
        )
    sessions_df = read_output(spark, f"{tmp_path}/sessions")
    assert_same_rows(
        sessions_df.select("started_at", "ended_at", "submissions"),
        [(start_time, end_time, 3), (next_session_time, next_session_time, 1)],
    )


def test_posts_within_one_day_after_pass_are_verified_in_any_arrival_order(
    spark, tmp_path
):
    def make_passed_submissions(user_id: str, passed_at) -> list[dict]:
        return [
            {
                "user_id": user_id,
                "submission_id": "s",
                "status": "Passed",
                "sent_at": passed_at,
            }
        ] * 2

    def make_posts(user_id: str, passed_at) -> list[dict]:
        delay_by_upvotes = {1: -TICK, 10: timedelta(), 100: DAY, 1000: DAY + TICK}
        return [
            {
                "user_id": user_id,
                "submission_id": "s",
                "sent_at": passed_at + delay,
                "upvotes": upvotes,
            }
            for upvotes, delay in delay_by_upvotes.items()
        ]

    later_passed_at = MIDNIGHT + 9 * DAY
    batches = [
        (
            make_passed_submissions("pass first", MIDNIGHT),
            make_posts("post first", later_passed_at),
        ),
        (make_passed_submissions("post first", later_passed_at), []),
        ([], make_posts("pass first", MIDNIGHT)[2:]),
    ]
    for new_submissions, new_posts in batches:
        result_df = verified_upvotes(
            append_and_stream(spark, tmp_path, "practice_submissions", new_submissions),
            append_and_stream(spark, tmp_path, "solution_posts", new_posts),
            str(tmp_path),
        )
    assert_same_rows(result_df, [("pass first", 1, 100), ("post first", 2, 110)])
