"""Tests that jobs produce the same tables after a restart, a crash between writes or a rerun."""

from itertools import count
from pathlib import Path
from threading import Event, Thread

import pytest

from podium.coding.data import Archive
from podium.coding.merges import merge_monthly_ratings, upsert_verdicts
from podium.plans import catalog, equivalent_sql
from podium.sources.stored import PartitionedTable, StoredTable
from podium.streaming import runner
from tests import made_up
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    checked_together,
    fetch_sql_rows,
)

QUERIES, STATEMENTS = catalog(), equivalent_sql()
STREAMED_TABLES = (
    "medals",
    "platform_log",
    "topic_messages",
    *made_up.ARCHIVE_TABLES.values(),
)

# Crashes to inject per job: each entry n is one run that fails after its nth write. The two
# append-only jobs write only through Spark's built-in file sink, so they restart without a crash.
CRASH_BATCHES = {
    **{name: [2] for name in QUERIES if name.startswith("stream_")},
    "stream_rejudged_leaderboard": [3],
    "stream_medal_standings": [3],
    "stream_verified_upvotes": [2, 2, 1],
    "route_log_job": [],
    "decode_topic_messages": [],
    "practice_report_job": [3],
    "competition_report_job": [4, 2],
    "user_report_job": [1],
    "log_to_reports_job": [4],
    "merge_new_games": [1, 1],
    "merge_monthly_ratings": [1, 2],
    "upsert_latest_verdicts": [2, 4],
}
FILES_PER_TABLE = 6


def write_input_files(data_path: Path, num_files: int) -> str:
    """Write edge-case data: `num_files` of six files per streamed table, out of `seq` order."""
    for table, rows in made_up.generate_edge_case_tables().items():
        table_dir = data_path / f"{table}.parquet"
        num_parts = FILES_PER_TABLE if table in STREAMED_TABLES else 1
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in range(num_files if table in STREAMED_TABLES else 1):
            if not (file_path := table_dir / f"{part}.parquet").exists():
                made_up.write_rows(file_path, table, rows[part::num_parts])
    return str(data_path)


@pytest.fixture(scope="module")
def run_until_killed(spark):
    """Yield a function that runs a job and crashes it between its nth write and recording it."""
    original_write = StoredTable._write
    countdowns = {}

    def write_then_crash(table: StoredTable, *args):
        version = original_write(table, *args)
        for output_dir, countdown in list(countdowns.items()):
            if table.path.startswith(output_dir) and next(countdown) == 1:
                raise RuntimeError("died on purpose")
        return version

    def run_job(
        name: str, data_dir: str, output_dir: str, writes_before_crash: int
    ) -> None:
        countdowns[output_dir] = count(writes_before_crash, -1)
        with pytest.raises(Exception, match="died on purpose"):
            QUERIES[name](spark, data_dir, output_dir)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_write", write_then_crash)
        yield run_job


@pytest.fixture(scope="module")
def recoveries(request, spark, awkward_dir, tmp_path_factory, run_until_killed):
    root = tmp_path_factory.mktemp("recovery")

    def check_recovery(name: str) -> None:
        data_path = root / name / "data"
        output_dir = str(root / name / "output")

        def run_and_verify(num_files: int) -> None:
            data_dir = write_input_files(data_path, num_files)
            assert_matches_sql(
                QUERIES[name](spark, data_dir, output_dir), STATEMENTS[name], data_dir
            )

        # Each Games is merged in full. Other jobs start empty and receive files incrementally.
        if name == "merge_new_games":
            write_input_files(data_path, FILES_PER_TABLE)
        else:
            result_df = QUERIES[name](
                spark, write_input_files(data_path, 0), output_dir
            )
            assert result_df.collect() == []
        for writes_before_crash in CRASH_BATCHES[name]:
            run_until_killed(
                name, write_input_files(data_path, 2), output_dir, writes_before_crash
            )
        if not CRASH_BATCHES[name]:
            run_and_verify(1)
        run_and_verify(FILES_PER_TABLE)
        run_and_verify(FILES_PER_TABLE)

    with pytest.MonkeyPatch.context() as patch:
        # Lower the interval so a few batches trigger live table compaction and old version cleanup.
        patch.setattr(runner, "_BATCHES_BETWEEN_REWRITES", 1)
        with checked_together(request, check_recovery) as futures:
            yield futures


@pytest.mark.parametrize("name", CRASH_BATCHES)
def test_job_recovers_and_rerun_is_idempotent(recoveries, name):
    recoveries[name].result()


def test_monthly_merge_does_not_require_rows_from_earlier_months(
    spark, awkward_dir, tmp_path
):
    submissions_df = Archive.load(spark, awkward_dir).submissions
    for month in (2, 3, 2, 4):
        batch_df = submissions_df.filter(f"month(sent_at) = {month}")
        merged_df = merge_monthly_ratings(batch_df, str(tmp_path))
    assert_matches_sql(merged_df, STATEMENTS["merge_monthly_ratings"], awkward_dir)
    assert StoredTable(spark, str(tmp_path)).loads() == [
        "2024-02",
        "2024-03",
        "2024-04",
    ]


def test_monthly_merge_handles_partial_loads_and_late_rows(
    spark, awkward_dir, tmp_path
):
    submissions_df = Archive.load(spark, awkward_dir).submissions
    for predicate in (
        "day(sent_at) < 11 AND seq % 5 != 0",
        "seq % 5 != 0",
        "seq % 5 = 0",
    ):
        merged_df = merge_monthly_ratings(
            submissions_df.filter(predicate), str(tmp_path)
        )
    assert_matches_sql(merged_df, STATEMENTS["merge_monthly_ratings"], awkward_dir)


def test_verdict_upsert_deduplicates_overlapping_out_of_order_loads(
    spark, awkward_dir, tmp_path
):
    practice_df = Archive.load(spark, awkward_dir).practice
    for predicate in ("seq > 4000", "seq < 0", "seq < 3000", "seq < 0", "seq > 1000"):
        current_df = upsert_verdicts(practice_df.filter(predicate), str(tmp_path))
    assert_matches_sql(current_df, STATEMENTS["upsert_latest_verdicts"], awkward_dir)
    assert_same_rows(
        PartitionedTable(spark, f"{tmp_path}/unidentified", "load")
        .read()
        .select("seq"),
        fetch_sql_rows(
            awkward_dir,
            "SELECT seq FROM practice_submissions WHERE submission_id IS NULL",
        ),
    )


@pytest.mark.parametrize("name", ["rating_history", "athlete_rankings"])
def test_slicing_and_salting_tolerate_shuffle_output_loss(
    spark, small_dir, as_if_large, name
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    finished = Event()

    def drop_shuffle_output_repeatedly() -> None:
        for iteration in count(1):
            if finished.wait(0.1 * iteration):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    Thread(target=drop_shuffle_output_repeatedly).start()
    try:
        assert_matches_sql(QUERIES[name](spark, small_dir), STATEMENTS[name], small_dir)
    finally:
        finished.set()


def test_state_store_defaults_apply_to_stream_without_changing_session(
    spark, small_dir, tmp_path
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    original_conf = session.conf.getAll
    QUERIES["stream_practice_stats"](session, small_dir, str(tmp_path))

    assert session.conf.getAll == original_conf
    state_dirs = {
        log.parent for log in tmp_path.glob("checkpoints/main/state/0/*/*.changelog")
    }
    assert len(state_dirs) == spark.sparkContext.defaultParallelism
