"""Tests for block-max search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from podium.llm.block_search import BlockIndex, quantize, search_top_k
from podium.llm.queries import find_nearest_embeddings
from podium.llm.queries_sql import NEAREST_EMBEDDINGS
from tests.helpers import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpus import table

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: dict, corpus: list, k: int) -> list[tuple]:
    result = []
    for query_id, query in queries.items():
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        )
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return result


def test_handles_ties_duplicates_and_short_vectors_across_shards_and_groups(spark):
    rng = np.random.default_rng(1)
    corpus = [
        (n, rng.integers(-2, 3, rng.integers(0, 6)).tolist()) for n in range(-20, 200)
    ]
    corpus += [(n, [1, 1, 1]) for n in range(200, 300)] + corpus[:3]
    invalid_rows = [(None, [9, 9]), (301, None), (302, [9, None])]
    queries = corpus[::13]
    result_df = search_top_k(
        table(spark, queries + queries[:2] + invalid_rows, VECTORS_SCHEMA),
        table(spark, corpus + invalid_rows, VECTORS_SCHEMA),
        k=7,
        block_size=4,
        shard_rows=25,
        group_rows=10,
    )
    assert_same_rows(result_df, brute_force_top_k(dict(queries), corpus, 7))


def test_prunes_blocks_that_cannot_reach_top_k():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-20, 20, (4000, 16))
    vectors[np.arange(4000), rng.integers(16, size=4000)] = rng.choice(
        [-900, 900], 4000
    )
    index = BlockIndex(np.arange(4000), vectors, block_size=16)
    hits = index.search(np.arange(1), vectors[:1], 10, skip_own=True).to_pydict()
    expected = brute_force_top_k({0: vectors[0]}, list(enumerate(vectors)), 10)
    assert list(zip(hits["vec_id"], hits["score"])) == [row[2:] for row in expected]
    assert index.blocks_scored < 0.1 * 4000 / 16


@pytest.mark.parametrize("dtype", [np.float32, np.float64, np.int64, object])
def test_small_batches_match_brute_force_for_each_dtype(monkeypatch, dtype):
    monkeypatch.setattr("podium.llm.block_search._BOUNDS_AT_ONCE", 500)
    monkeypatch.setattr("podium.llm.block_search._HITS_AT_ONCE", 20)
    rng = np.random.default_rng(3)
    ids = rng.permutation(300) - 150
    vectors = rng.integers(-3, 4, (300, 5))
    vectors[::3] = vectors[0]
    queries = dict(zip(ids[:40], vectors[:40]))
    index = BlockIndex(ids, vectors.astype(dtype), block_size=7)
    hits = index.search(
        ids[:40], vectors[:40].astype(dtype), 10, skip_own=True
    ).to_pydict()
    expected = brute_force_top_k(queries, list(zip(ids, vectors)), 10)
    assert list(zip(*hits.values())) == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]


@pytest.mark.parametrize("bits", [11, 12, 26, 27])
def test_scores_are_exact_near_float_precision_limits(spark, bits):
    vectors = [(n, [2**bits, n]) for n in range(1, 30)]
    corpus_df = table(spark, vectors, VECTORS_SCHEMA)
    result_df = search_top_k(corpus_df.filter("vec_id = 1"), corpus_df, 5)
    assert sorted(collect_rows(result_df)) == brute_force_top_k(
        dict(vectors[:1]), vectors, 5
    )


def test_handles_few_or_no_candidates(spark):
    two_row_df = table(spark, [(1, [1]), (2, [-3])], VECTORS_SCHEMA)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert_same_rows(
        search_top_k(two_row_df, two_row_df), [(1, 1, 2, -3), (2, 1, 1, -3)]
    )
    assert_same_rows(
        search_top_k(two_row_df, two_row_df, k=1, skip_own=False),
        [(1, 1, 1, 1), (2, 1, 2, 9)],
    )
    assert (
        search_top_k(two_row_df, empty_df).collect()
        == search_top_k(empty_df, two_row_df).collect()
        == []
    )


def test_large_scores_are_exact_or_raise_overflow_error(spark):
    vectors = [(0, [2**40, 1]), *((n, [2**20, n]) for n in range(1, 60))]
    vectors_df = table(spark, vectors, VECTORS_SCHEMA)
    assert sorted(
        collect_rows(search_top_k(vectors_df, vectors_df, 3))
    ) == brute_force_top_k(dict(vectors), vectors, 3)
    overflow_df = table(spark, [(1, [2**40]), (2, [2**40])], VECTORS_SCHEMA)
    with pytest.raises(PythonException, match="OverflowError"):
        search_top_k(overflow_df, overflow_df).collect()


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    floats_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "v array<float>"
    )
    assert (
        collect_rows(floats_df.select(quantize("v")))
        == [([512, -1],), ([],)] + [(None,)] * 4
    )


def test_nearest_embeddings_query_matches_sql(spark, small_dir):
    assert_matches_sql(
        find_nearest_embeddings(spark, small_dir), NEAREST_EMBEDDINGS, small_dir
    )
