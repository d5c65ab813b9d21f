"""Tests for jump consistent hashing against the published algorithm, and shard/slot invariants."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from podium.llm.queries import assign_document_shards
from podium.llm.sharding import (
    LCG_MULTIPLIER,
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    write_shards,
)
from tests.helpers import assert_same_rows, fetch_sql_rows, physical_plan
from tests.llm.corpus import assert_extra_columns_preserved, table


def reference_shard(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * LCG_MULTIPLIER + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    ]
    assert_same_rows([(row.shard, row.slot) for row in rows], expected_slots)


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(0)
    shard_counts = (1, 2, 8, 9, 1000, 2**31 - 1)
    seeds = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(300)),
    ]
    result_df = spark.createDataFrame([(seed,) for seed in seeds], "seed long").select(
        "seed", *(jump_hash(col("seed"), num_shards) for num_shards in shard_counts)
    )
    assert_same_rows(
        result_df,
        [
            (s, *(reference_shard(s, num_shards) for num_shards in shard_counts))
            for s in seeds
        ],
    )
    with pytest.raises(ValueError):
        jump_hash(col("seed"), 0)


def test_adding_a_shard_moves_rows_evenly_and_only_to_the_new_shard(spark):
    moved_rows = find_rows_to_reshard(spark.range(18_000), "id", 8, 9).collect()
    assert {row.new_shard for row in moved_rows} == {8}
    assert all(200 < n < 300 for n in Counter(row.shard for row in moved_rows).values())


def test_null_hot_and_duplicate_keys_get_contiguous_slots(spark, as_if_large):
    keys = [None, None, "", "x" * 50_000, *["hot"] * 150, *map(str, range(300))]
    input_df = table(
        spark, [(key, "old") for key in keys], "doc_id string, shard string"
    )
    sharded_df = assign_shards(input_df, "doc_id", 3)
    rows = sharded_df.collect()
    assert sharded_df.columns == [*input_df.columns, "slot"]
    assert Counter(row.doc_id for row in rows) == Counter(keys)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(set(keys))
    assert_contiguous_slots(rows)
    assert_extra_columns_preserved(sharded_df)
    assert assign_shards(input_df.limit(0), "doc_id", 3).collect() == []


def test_written_shards_match_shard_assignments(spark, tmp_path):
    write_shards(spark.range(200), "id", 4, f"{tmp_path}/shards")
    expected_df = assign_shards(spark.range(200).selectExpr("int(id)"), "id", 4).drop(
        "slot"
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/shards"), expected_df)


def test_sharding_query_assigns_every_document(spark, small_dir):
    result_df = assign_document_shards(spark, small_dir)
    rows = result_df.collect()
    assert_contiguous_slots(rows)
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    expected_sizes = fetch_sql_rows(
        small_dir, "SELECT doc_id, strlen(text) + 1 FROM documents"
    )
    assert_same_rows([(row.doc_id, row.size) for row in rows], expected_sizes)
    assert not re.search("Python|Arrow", physical_plan(result_df))
