"""Tests for stored tables and scratch space: reruns, failed writes and file retention."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from podium.sources.scratch import materialize, get_shared_folder
from podium.sources.stored import (
    DELETED_COL,
    KeyedTable,
    PartitionedTable,
    StoredTable,
    read_output,
    sum_aggregates,
)
from tests.helpers import assert_same_rows, physical_plan


def test_rerun_replaces_contents_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the table's")
    StoredTable(spark, str(tmp_path)).replace(spark.range(3))
    paths_before = set(tmp_path.rglob("*"))
    StoredTable(spark, str(tmp_path)).replace(spark.range(7, 8))
    assert_same_rows(StoredTable(spark, str(tmp_path)).read(), [(7,)])
    assert paths_before < set(tmp_path.rglob("*"))


def test_failed_write_preserves_previous_contents(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1), load="good")
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).selectExpr("8 div (id - 8) AS id"), load="bad")
    assert table.loads() == ["good"]
    assert_same_rows(table.read(), [(0,)])
    assert_same_rows(table.replace(spark.range(5, 6), load="bad"), [(5,)])


def test_missing_tables_and_unsafe_load_ids_raise_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()
    with pytest.raises(ValueError):
        StoredTable(spark, str(tmp_path)).replace(spark.range(1), load="../elsewhere")


@pytest.mark.parametrize("max_deltas", [0, 2])
def test_upsert_is_idempotent_and_table_is_readable_by_path(
    spark, tmp_path, max_deltas
):
    for load_id in (1, 2, 2, 3, 1, 4, 5):
        table = KeyedTable(
            spark, str(tmp_path), ["key"], sum_aggregates("n"), max_deltas=max_deltas
        )
        table.upsert(
            str(load_id),
            spark.range(load_id).selectExpr("nullif(id, 0) AS key", "1 AS n"),
        )
    expected = [(None, 5), (1, 4), (2, 3), (3, 2), (4, 1)]
    assert_same_rows(StoredTable(spark, str(tmp_path)).read(), expected)


def test_deleted_keys_are_hidden_immediately_and_purged_on_full_compaction(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), ["id"], {DELETED_COL: f"max({DELETED_COL})"}, max_deltas=1
    )
    for load_id, (num_keys, deleted) in enumerate([(3, False), (1, True), (2, True)]):
        table.upsert(
            str(load_id),
            spark.range(num_keys).selectExpr("id", f"{deleted} AS {DELETED_COL}"),
        )
        assert_same_rows(
            read_output(spark, str(tmp_path)), [(key,) for key in range(load_id, 3)]
        )
    assert spark.read.parquet(f"{tmp_path}/*.full.2").count() == 1


def test_small_deltas_are_compacted_without_rewriting_large_table(spark, tmp_path):
    aggregates = {**sum_aggregates("n"), DELETED_COL: f"max({DELETED_COL})"}
    table = KeyedTable(
        spark, str(tmp_path), ["id"], aggregates, max_deltas=2, keep_history=False
    )
    table.upsert(
        "large",
        spark.range(50_000).selectExpr("id", "1 AS n", f"false AS {DELETED_COL}"),
    )
    for load_id in range(7):
        keys_df = spark.range(min(load_id, 1), 2)
        table.upsert(
            str(load_id), keys_df.selectExpr("id", "1 AS n", f"id = 0 AS {DELETED_COL}")
        )
    assert_same_rows(
        read_output(spark, str(tmp_path)).filter("id < 3"), [(1, 8), (2, 1)]
    )
    assert table.loads() == ["large", "4", "5", "6"]
    assert len(list(tmp_path.glob("*.full.*"))) == 1


def test_all_output_types_are_readable_by_path(spark, tmp_path):
    StoredTable(spark, f"{tmp_path}/report", "json").replace(spark.range(1))
    PartitionedTable(spark, f"{tmp_path}/divided", "year").replace(2012, spark.range(1))
    spark.range(1).write.parquet(f"{tmp_path}/plain")
    for name, row in {
        "report": ('{"id":0}',),
        "divided": (0, 2012),
        "plain": (0,),
    }.items():
        assert_same_rows(read_output(spark, f"{tmp_path}/{name}"), [row])


def test_disabling_history_deletes_only_stale_versions_from_current_run(
    spark, tmp_path
):
    StoredTable(spark, str(tmp_path), keep_history=False).replace(
        spark.range(1), "earlier-run"
    )
    table = StoredTable(spark, str(tmp_path), keep_history=False)
    for load_id in "abcd":
        table.replace(spark.range(1), load_id)
    assert table.loads() == ["earlier-run", "c", "d"]


def test_partitions_are_overwritten_and_pruned_independently(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "with space"), "year")
    for year, value in [(2012, 1), (2016, 2), (2012, 3)]:
        table.replace(year, spark.range(value, value + 1))
    assert_same_rows(table.read(), [(3, 2012), (2, 2016)])
    assert "PartitionFilters: [isnotnull(year" in physical_plan(
        table.read().filter("year = 2016")
    )


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    files = materialize(spark.range(1)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
