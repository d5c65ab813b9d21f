"""End-to-end tests from logs and topics to JSON reports. All lines and messages are synthetic."""

import json
import os

import pytest

from podium.cli import main
from podium.coding.events import tokenize_log
from podium.plans import feeds, live
from podium.sources.stored import StoredTable, read_output
from tests import made_up
from tests.helpers import assert_same_rows, fetch_sql_rows, read_json_report

LOG_LINES = [
    "problem u_9 p_1 Graphs Medium s_1 Passed C++ 500",
    "problem u_10 p_2 Stacks&Queues Hard s_2 Failed Go 1000\r",
    "competition c_2 u_9 cp_1 Greedy Hard cs_1 TLE Rust 240 39",
    "",
    "competition c_2 u_10 cp_1 Greedy Hard cs_2 Failed Rust 2000 5",
    "competition c_10 u_10 cp_2 Heaps Easy cs_3 Passed Rust 1000 soon",
    "competition c_10 u_9 cp_2 Heaps Easy cs_4 Passed Rust 1000 4",
    "solution u_7 p_1 s_1 37",
    "EOF",
    "solution u_9 p_1 s_1 99",
]
EXPECTED_REPORTS = {
    "practice": [
        {
            "most_used_language": ["C++", "Go"],
            "most_difficult_category": ["Stacks&Queues"],
        }
    ],
    "competitions": [{"c_10": {"u_9": 1000}}, {"c_2": {"u_10": 0, "u_9": 1974}}],
    "users": [
        {"best_contributor": ["u_7"], "user_elo_rating": {"u_10": 1215, "u_9": 1310}}
    ],
}


def assert_reports_equal(output_dir, expected=EXPECTED_REPORTS) -> None:
    """Compare reports as serialized JSON so that key order is also checked."""
    actual = {name: read_json_report(output_dir / name / "report") for name in expected}
    assert json.dumps(actual) == json.dumps(expected)


def test_text_files_are_ingested_incrementally_across_runs(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    for name, lines, mtime in (
        ("2.log", LOG_LINES[:5], 10**9),
        ("1.log", LOG_LINES[5:], 10**8),
    ):
        (tmp_path / "logs" / name).write_bytes("\n".join(lines).encode())
        os.utime(tmp_path / "logs" / name, (mtime, mtime))
        main(
            [
                "reports",
                str(tmp_path / "logs"),
                str(tmp_path / "out"),
                "--topics",
                "a",
                "b",
                "c",
            ]
        )
    assert_reports_equal(tmp_path / "out")
    quarantined_df = read_output(spark, f"{tmp_path}/out/competitions/set_aside")
    reasons = [row.reason for row in quarantined_df.orderBy("seq").collect()]
    assert reasons == ["blank", "bad_time_taken", "end_marker"]


@pytest.mark.parametrize("file_format", ["text", "parquet"])
def test_separate_route_and_consume_commands_process_single_file(
    spark, tmp_path, file_format
):
    log_path = tmp_path / "log"
    broker = str(tmp_path / "topics")
    if file_format == "text":
        log_path.write_bytes("\n".join(LOG_LINES).encode())
    else:
        made_up.write_rows(
            log_path, "platform_log", [{"line": line} for line in LOG_LINES]
        )
    main(
        [
            "route",
            str(log_path),
            broker,
            str(tmp_path / "router"),
            "--format",
            file_format,
        ]
    )
    main(["consume", "users", broker, "users", str(tmp_path / "users")])
    assert_reports_equal(tmp_path, {"users": EXPECTED_REPORTS["users"]})


def test_backfill_writes_same_reports_as_streaming(spark, tables, tmp_path):
    data_dir = tables(platform_log=[{"line": line} for line in LOG_LINES])
    main(["query", "backfill_reports", data_dir, "--output", str(tmp_path)])
    assert_reports_equal(tmp_path)


def test_user_report_handles_upvote_totals_exceeding_64_bits(spark, tables, tmp_path):
    payload = json.dumps(["solution", "u", "p", "s", str(2**63 - 1)]).encode()
    data_dir = tables(topic_messages=[{"topic": "users", "payload": payload}] * 4)
    feeds.user_report_job(spark, data_dir, str(tmp_path / "users"))
    assert_reports_equal(
        tmp_path, {"users": [{"best_contributor": ["u"], "user_elo_rating": {}}]}
    )


def test_reports_preserve_schema_on_empty_input(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    main(["reports", str(tmp_path / "logs"), str(tmp_path)])
    empty_reports = {
        "practice": [{"most_used_language": [], "most_difficult_category": []}],
        "competitions": [],
        "users": [{"best_contributor": [], "user_elo_rating": {}}],
    }
    assert_reports_equal(tmp_path, empty_reports)


def test_jobs_quarantine_rejected_records(spark, awkward_dir, tmp_path):
    decoded_df = feeds.decode_topic_messages(spark, awkward_dir, f"{tmp_path}/a")
    payloads = dict(
        fetch_sql_rows(awkward_dir, "SELECT seq, payload FROM topic_messages")
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/a/unreadable").select("seq", "payload"),
        [
            (row.seq, payloads[row.seq])
            for row in decoded_df.filter("state = 'unreadable'").collect()
        ],
    )

    leaderboard_rows = live.stream_live_leaderboard(
        spark, awkward_dir, f"{tmp_path}/b"
    ).collect()
    skipped_count = spark.read.parquet(f"{tmp_path}/b/skipped").count()
    [(total_count,)] = fetch_sql_rows(
        awkward_dir, "SELECT count(*) FROM contest_submissions"
    )
    assert (
        sum(row.submissions for row in leaderboard_rows) + skipped_count == total_count
    )

    feeds.parse_log_events(spark, awkward_dir, f"{tmp_path}/c")
    quarantined_df = feeds.quarantine_log_lines(spark, awkward_dir).drop("n_tokens")
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/c/incomplete").read(),
        quarantined_df.filter("reason IN ('blank', 'unknown_tag', 'short')"),
    )
