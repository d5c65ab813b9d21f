"""Scalability tests that inspect physical plans and partition sizes. All rows are synthetic."""

import re
from datetime import date
from hashlib import sha256, sha512
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from podium.coding.users import find_similar_solvers
from podium.games import audits, summaries
from podium.games.awards import build_awards
from podium.games.data import Games
from podium.operators import edit_distance
from podium.operators.joins import PairJoin, pair_join
from podium.operators.slices import SLICE_COL, Descending, Slices
from podium.plans import catalog, coding, equivalent_sql, games
from podium.sources.scratch import materialize, new_scratch_path
from podium.sources.stored import sum_aggregates
from podium.streaming.runner import open_live_table, build_key_filter
from tests.helpers import (
    SIXTEEN_TASKS_CONF,
    assert_matches_sql,
    largest_share,
    physical_plan,
    collect_rows,
    settings,
)

HOT_KEY_RESULT = {
    "id": "a",
    "sport": "judo",
    "event": "final",
    "name": "Ana",
    "country": "usa",
}
# Parquet dictionary encoding stores this once per file, however many rows contain it.
LONG_TEXT = "long " * 400


@pytest.fixture
def sixteen_tasks(spark):
    with settings(
        spark, {**SIXTEEN_TASKS_CONF, "spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield


@pytest.fixture
def hot_games(tables) -> str:
    athlete_tables = {
        f"athletes_{year}": [HOT_KEY_RESULT] * 300 for year in (2012, 2016, 2020)
    }
    return tables(
        **athlete_tables,
        medals=[{**HOT_KEY_RESULT, "year": 2012, "medal": "gold"}] * 300,
    )


@pytest.fixture
def crowded_birthday(tables) -> str:
    """Write athletes skewed by date of birth.

    One date has 20,000 dissimilar names plus a misspelled duplicate; another has two similar names.
    """
    names = [sha256(str(i).encode()).hexdigest()[:14] for i in range(20_000)]
    athletes = [(str(i), name, 1) for i, name in enumerate(names)]
    athletes += [("again", names[0][2:], 1), ("x", "Ana", 2), ("y", "Anna", 2)]
    return tables(
        athletes_2012=[
            {
                **HOT_KEY_RESULT,
                "id": athlete_id,
                "name": name,
                "dob": date(1990, 1, day),
            }
            for athlete_id, name, day in athletes
        ]
    )


@pytest.fixture
def signatures_per_task(monkeypatch) -> list[int]:
    """Record the number of signatures each task generates during edit-distance matching."""
    signature_counts = []

    def count_and_join(edited_df, originals_df, join_keys) -> PairJoin:
        counts_df = edited_df.groupBy(spark_partition_id()).agg(
            F.count("*"), F.max("signature")
        )
        signature_counts.extend(count for _, count, _ in counts_df.collect())
        return PairJoin(edited_df, originals_df, join_keys)

    monkeypatch.setattr(edit_distance, "PairJoin", count_and_join)
    return signature_counts


@pytest.fixture
def bulky_games(tables) -> str:
    """Write tables of a few megabytes each, which Spark would auto-broadcast by default."""
    ids = [sha512(str(i).encode()).hexdigest() for i in range(30_000)]
    rows = [{**HOT_KEY_RESULT, "id": key} for key in ids]
    return tables(
        athletes_2012=[{**row, "coach_id": row["id"]} for row in rows],
        medals=[{**row, "year": 2012, "medal": "gold"} for row in rows],
        coaches=rows,
    )


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Record the physical plan of every Parquet write, including scratch tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options) -> None:
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def get_join_strategies(join_key: str, plans: list[str]) -> set[str]:
    return set(re.findall(rf"(\w+Join) \[.*\b{join_key}#", "\n".join(plans)))


def get_athlete_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "/athletes_" in line
    ]


def test_similar_solvers_avoid_skew_on_identical_sets(spark, sixteen_tasks):
    practice_df = spark.range(30_000).selectExpr(
        "string(id div 10) AS user_id",
        "string(id % 10) AS problem_id",
        "'Passed' AS status",
    )
    partition_sizes = dict(
        find_similar_solvers(practice_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(partition_sizes.values()) == 3000 * 2999 / 2
    assert max(partition_sizes.values()) < sum(partition_sizes.values()) / 4


def test_duplicate_candidates_avoid_skew_on_same_name(
    spark, tables, sixteen_tasks, monkeypatch
):
    joined_dfs = []
    monkeypatch.setattr(
        audits,
        "pair_join",
        lambda *args: joined_dfs.append(pair_join(*args)) or joined_dfs[-1],
    )
    same_name_rows = [
        {**HOT_KEY_RESULT, "id": str(i), "dob": date(1990, 1, 1)} for i in range(1000)
    ]
    candidates_df = games.athlete_duplicate_candidates(
        spark, tables(athletes_2012=same_name_rows)
    )
    assert candidates_df.count() == 1000 * 999 / 2
    assert largest_share(joined_dfs[-1], spark_partition_id()) < 0.25


def test_duplicate_candidates_limit_signatures_per_task(
    spark, crowded_birthday, signatures_per_task
):
    candidates_df = games.athlete_duplicate_candidates(spark, crowded_birthday)
    assert sorted(collect_rows(candidates_df)) == [("0", "AGAIN", 2), ("X", "Y", 1)]
    assert max(signatures_per_task) <= 1_000_000


def test_athlete_resolution_limits_signatures_per_task(
    spark, crowded_birthday, signatures_per_task
):
    merged_df = games.resolve_athletes_job(spark, crowded_birthday).filter(
        "id != person_id"
    )
    assert sorted(collect_rows(merged_df.select("id", "person_id"))) == [
        ("AGAIN", "0"),
        ("Y", "X"),
    ]
    assert max(signatures_per_task) <= 1_000_000


def test_awards_join_avoids_skew_on_hot_key(spark, hot_games, sixteen_tasks):
    awards_df = build_awards(Games.load(spark, hot_games))
    assert awards_df.count() == 300 * 300
    assert largest_share(awards_df, spark_partition_id()) < 0.25


def test_salted_ranking_prunes_unused_columns(spark, hot_games, sixteen_tasks):
    plan = physical_plan(games.best_athlete_per_sport(spark, hot_games))
    assert "_salt" in plan and len(get_athlete_scans(plan)) == 3
    for scan in get_athlete_scans(plan):
        scanned_columns = re.findall(
            r"\b([a-z]\w*):", scan.partition("ReadSchema: struct")[2]
        )
        assert scanned_columns == ["id", "name", "sport", "event"]


def test_slice_lookup_avoids_exponential_plan_growth(spark, sixteen_tasks):
    df = spark.range(2000).selectExpr("id % 3 AS a", "id % 5 AS b", "id % 7 AS c", "id")

    def get_plan_size(num_slices: int) -> int:
        with settings(spark, {"spark.sql.shuffle.partitions": num_slices}):
            sliced_df = Slices(df, ["a", Descending("b"), "c", "id"]).rows
            return len(physical_plan(sliced_df.filter(col(SLICE_COL) == 1)))

    assert get_plan_size(16) < 2 * get_plan_size(2)


@pytest.mark.parametrize(
    "name", ["athlete_rankings", "coach_rankings", "medal_order", "rank_in_group"]
)
def test_rankings_support_1000_shuffle_partitions(
    spark, awkward_dir, sixteen_tasks, name
):
    with settings(spark, {"spark.sql.shuffle.partitions": 1000}):
        assert_matches_sql(
            catalog()[name](spark, awkward_dir), equivalent_sql()[name], awkward_dir
        )


def test_coach_rankings_do_not_broadcast_large_coaches_table(
    spark, bulky_games, written_plans
):
    ranked_df = games.coach_rankings(spark, bulky_games)
    assert get_join_strategies(
        "coach_id", [*written_plans, physical_plan(ranked_df)]
    ) == {"SortMergeJoin"}
    assert_matches_sql(ranked_df, equivalent_sql()["coach_rankings"], bulky_games)


def test_coach_rankings_broadcast_small_awards_table_instead_of_highly_compressed_coaches(
    spark, tables, written_plans
):
    coaches = [
        {**HOT_KEY_RESULT, "id": str(i), "name": LONG_TEXT} for i in range(20_000)
    ]
    unmatched_ids = [sha512(str(i).encode()).hexdigest() for i in range(3000)]
    data_dir = tables(
        athletes_2012=[
            {**HOT_KEY_RESULT, "coach_id": coach_id}
            for coach_id in ["1", "2", *unmatched_ids]
        ],
        medals=[{**HOT_KEY_RESULT, "year": 2012, "medal": "gold"}],
        coaches=coaches,
    )
    ranked_df = games.coach_rankings(spark, data_dir)
    plans = "\n".join([*written_plans, physical_plan(ranked_df)])
    assert re.findall(r"Join \[coach_id#.*(Build\w+)", plans) == [
        "BuildRight",
        "BuildRight",
    ]
    assert_matches_sql(ranked_df, equivalent_sql()["coach_rankings"], data_dir)


@pytest.mark.parametrize("name", ["medal_order", "rank_in_group"])
def test_rankings_do_not_broadcast_large_medals_table(
    spark, bulky_games, written_plans, name
):
    ranked_df = catalog()[name](spark, bulky_games)
    assert get_join_strategies("event", [*written_plans, physical_plan(ranked_df)]) == {
        "SortMergeJoin"
    }
    assert_matches_sql(ranked_df, equivalent_sql()[name], bulky_games)


def test_rankings_do_not_broadcast_highly_compressed_medals_table(
    spark, tables, written_plans
):
    rows = [{**HOT_KEY_RESULT, "id": str(i), "event": LONG_TEXT} for i in range(20_000)]
    medals = [{**row, "year": 2012, "medal": "gold"} for row in rows]
    data_dir = tables(athletes_2012=rows, medals=medals)
    ranked_df = catalog()["rank_in_group"](spark, data_dir)
    assert get_join_strategies("event", [*written_plans, physical_plan(ranked_df)]) == {
        "SortMergeJoin"
    }
    assert_matches_sql(ranked_df, equivalent_sql()["rank_in_group"], data_dir)


def test_rankings_broadcast_small_medals_table(spark, hot_games):
    plan = physical_plan(games.best_athlete_per_sport(spark, hot_games))
    assert get_join_strategies("event", [plan]) == {"BroadcastHashJoin"}


def test_athlete_resolution_scores_results_without_join(spark, tables, written_plans):
    entries = [
        HOT_KEY_RESULT,
        HOT_KEY_RESULT,
        *({**HOT_KEY_RESULT, "event": e} for e in (None, "heat")),
    ]
    event_medals = [
        ("final", "silver"),
        ("final", "gold"),
        (None, "gold"),
        ("not entered", "gold"),
    ]
    medals = [
        {**HOT_KEY_RESULT, "year": 2012, "event": event, "medal": medal}
        for event, medal in event_medals
    ]
    resolved_df = games.resolve_athletes_job(
        spark, tables(athletes_2012=entries, medals=medals)
    )
    assert collect_rows(resolved_df) == [("A", "A", "ANA", 20, 20)]
    assert written_plans and not get_join_strategies("event", written_plans)


def test_salted_awards_view_supports_predicate_pushdown(
    spark, hot_games, sixteen_tasks
):
    statement = "SELECT id FROM awards WHERE country = 'USA' AND year = 2012"
    plan = physical_plan(summaries.run_sql(Games.load(spark, hot_games), statement))
    [scan] = get_athlete_scans(plan)
    assert "_stripe" in plan and "athletes_2012" in scan and "= USA" in scan


def test_small_batch_reads_only_stored_rows_matching_its_keys(
    spark, tmp_path, sixteen_tasks
):
    table = open_live_table(
        spark, str(tmp_path), ["user_id"], sum_aggregates("n"), found_by=["user_id"]
    )
    for load_id in "ab":
        table.upsert(
            load_id, spark.range(20_000).selectExpr("string(id) AS user_id", "1 AS n")
        )
    matched_df = table.read(
        build_key_filter(materialize(spark.sql("SELECT '7' user_id")), ["user_id"])
    )
    assert "EqualTo(user_id_bucket" in physical_plan(matched_df)
    assert collect_rows(matched_df.select("user_id", "n")) == [("7", 2)]


@pytest.mark.parametrize("query", [coding.head_to_head_elo, games.training_groups])
def test_iterative_queries_clean_up_scratch_tables(spark, small_dir, query):
    scratch_dir = Path(new_scratch_path(spark)).parent
    paths_before = set(scratch_dir.iterdir())
    assert query(spark, small_dir).count() > 0
    assert len(set(scratch_dir.iterdir()) - paths_before) <= 2
