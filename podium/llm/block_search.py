"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

The corpus is partitioned into shards and the queries into groups, both of bounded size, and one
task searches one shard for one group. Neither side is broadcast or collected. Scores are integers,
so bounds and ties are exact.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exists,
    explode,
    floor,
    forall,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    when,
)

from podium.operators.ranking import top_k
from podium.operators.slices import Descending

_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_BOUNDS_AT_ONCE = 1 << 22
_HITS_AT_ONCE = 1 << 18
_ROUND_GROWTH_FACTOR = 8
# Numeric dtypes, fastest first, and the magnitude below which each represents integers exactly.
_EXACT_INTEGER_LIMITS = {
    np.float32: 2**24,
    np.float64: 2**52,
    np.int64: 2**62,
    object: math.inf,
}


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Scale and floor each component; return null if any component is null or not finite."""
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def _split_by_sign(vectors: np.ndarray) -> np.ndarray:
    """Expand each dimension into two terms: its value and its negation."""
    return np.concatenate([vectors, -vectors], axis=-1)


class _TopKHits:
    """Running top-k hits for each query in a batch. Queries are addressed by batch row index."""

    def __init__(self, query_ids: np.ndarray, k: int, skip_own: bool, dtype: np.dtype):
        self._query_ids = query_ids
        self._k = k
        self._skip_own = skip_own
        min_score = np.iinfo(dtype).min if dtype.kind == "i" else -math.inf
        self.kth_score = np.full(len(query_ids), min_score, dtype)
        self._kth_id = np.zeros(len(query_ids), np.int64)
        self._hits = [(np.empty(0, np.intp), np.empty(0, np.int64), np.empty(0, dtype))]
        self._unsettled = 0

    def offer(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Buffer candidate hits from a query-by-document score matrix."""
        candidates = np.flatnonzero(scores >= self.kth_score[query_rows, None])
        if len(candidates):
            query_idx, doc_idx = np.divmod(candidates, len(ids))
            self._hits.append(
                (query_rows[query_idx], ids[doc_idx], scores[query_idx, doc_idx])
            )
            self._unsettled += len(candidates)
        if self._unsettled > _HITS_AT_ONCE:
            self.settle()

    def settle(self) -> None:
        """Prune each query's buffered hits to the top k and update its kth-score threshold."""
        query_rows, ids, scores = map(np.concatenate, zip(*self._hits))
        is_candidate = (scores > self.kth_score[query_rows]) | (
            ids <= self._kth_id[query_rows]
        )
        if self._skip_own:
            is_candidate &= ids != self._query_ids[query_rows]
        order = np.flatnonzero(is_candidate)
        order = order[np.lexsort((ids[order], -scores[order], query_rows[order]))]
        ranks = np.arange(1, len(order) + 1) - np.searchsorted(
            query_rows[order], query_rows[order]
        )
        top_idx = order[ranks <= self._k]
        kth_idx = order[ranks == self._k]
        self.kth_score[query_rows[kth_idx]], self._kth_id[query_rows[kth_idx]] = (
            scores[kth_idx],
            ids[kth_idx],
        )
        self._hits, self._unsettled = [
            (query_rows[top_idx], ids[top_idx], scores[top_idx])
        ], 0

    def result(self) -> pa.RecordBatch:
        """Return the hits ordered by query, then by descending score."""
        self.settle()
        [(query_rows, ids, scores)] = self._hits
        return pa.record_batch(
            [self._query_ids[query_rows], ids, scores.astype(np.int64)], _HIT_SCHEMA
        )


class BlockIndex:
    """Block-max index that stores term maxima and a forward index per block of documents.

    Documents are sorted by their highest-weighted term, which tightens the upper bounds.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        order = np.lexsort((ids, _split_by_sign(vectors).argmax(axis=1)))
        offsets = np.arange(0, len(ids), block_size)
        self._ids = np.split(ids[order], offsets[1:])
        self._forward = np.split(vectors[order], offsets[1:])
        self._maxima = np.maximum.reduceat(_split_by_sign(vectors[order]), offsets)
        self.blocks_scored = 0

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int, skip_own: bool
    ) -> pa.Table:
        """Return each query's top k as `query_id`, `vec_id` and `score`; smaller ids win ties."""
        batch_size = max(_BOUNDS_AT_ONCE // len(self._ids), 1)
        batches = (
            slice(start, start + batch_size) for start in range(0, len(ids), batch_size)
        )
        hits = [
            self._search_batch(ids[batch], queries[batch], k, skip_own)
            for batch in batches
        ]
        return pa.Table.from_batches(hits, _HIT_SCHEMA)

    def _search_batch(
        self, ids: np.ndarray, queries: np.ndarray, k: int, skip_own: bool
    ):
        """Scan each query's blocks by descending upper bound until it drops below the kth score.

        Queries advance together in rounds, so a block is scored at once for all that need it.
        """
        upper_bounds = np.maximum(_split_by_sign(queries), 0) @ self._maxima.T
        top_hits = _TopKHits(ids, k, skip_own, upper_bounds.dtype)
        for round_mask in _iter_block_masks(upper_bounds):
            # A block whose bound equals the kth score may still contain a tie with a smaller id.
            active_mask = np.ascontiguousarray(
                (round_mask & (upper_bounds >= top_hits.kth_score[:, None])).T
            )
            if not active_mask.any():
                break
            for block in np.flatnonzero(active_mask.any(axis=1)):
                query_rows = np.flatnonzero(active_mask[block])
                scores = queries.take(query_rows, axis=0) @ self._forward[block].T
                top_hits.offer(query_rows, self._ids[block], scores)
                self.blocks_scored += len(query_rows)
            top_hits.settle()
        return top_hits.result()


def _iter_block_masks(upper_bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield query-by-block masks in descending bound order, in geometrically growing rounds."""
    remaining = np.argsort(-upper_bounds, axis=1)
    round_size = 1
    while remaining.size:
        mask = np.zeros(upper_bounds.shape, bool)
        np.put_along_axis(mask, remaining[:, :round_size], True, axis=1)
        yield mask
        remaining = remaining[:, round_size:]
        round_size = round_size * _ROUND_GROWTH_FACTOR


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices of equal width, zero-padding shorter vectors."""
    column_lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(lengths.max() for lengths in column_lengths))
    matrices = [np.zeros((len(lengths), width), np.int64) for lengths in column_lengths]
    for matrix, lengths, column in zip(matrices, column_lengths, columns):
        matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(column).to_numpy()
    return matrices


def _search_cell(
    k: int, block_size: int, skip_own: bool, queries: pa.Table, shard: pa.Table
):
    if not queries.num_rows or not shard.num_rows:
        return _HIT_SCHEMA.empty_table()
    query_vectors, doc_vectors = _to_padded_matrices(queries["vector"], shard["vector"])
    # No bound, score or partial sum of either can exceed this magnitude.
    max_magnitude = (
        np.abs(query_vectors, dtype=float)
        @ np.abs(doc_vectors, dtype=float).max(axis=0)
    ).max()
    exact_dtype = next(
        dtype for dtype, limit in _EXACT_INTEGER_LIMITS.items() if max_magnitude < limit
    )
    index = BlockIndex(
        shard["id"].to_numpy(), doc_vectors.astype(exact_dtype), block_size
    )
    return index.search(
        queries["id"].to_numpy(), query_vectors.astype(exact_dtype), k, skip_own
    )


def _replicate_to_grid(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash rows into buckets along one axis of the grid and replicate them along the other."""
    bucketed = df.withColumn(
        bucket_col, pmod(F.hash("id", spark_partition_id()), lit(num_buckets))
    )
    return bucketed.withColumn(
        replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
    )


def search_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    block_size: int = 16,
    shard_rows: int = 50_000,
    group_rows: int = 20_000,
) -> DataFrame:
    """Return each query's top k matches as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `vector`; rows with a null in either are dropped, and
    shorter vectors are zero-padded. Ties go to the smaller id. With `skip_own`, a query does not
    match its own id. Duplicate corpus rows are separate candidates, while queries are deduplicated
    by id, keeping the smallest vector. A top score that overflows 64 bits raises an error.
    """

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        typed = df.selectExpr(
            "bigint(vec_id) AS id", "cast(vector AS array<long>) AS vector"
        )
        return typed.dropna().filter(~exists("vector", isnull))

    num_shards = math.ceil(corpus.count() / shard_rows)
    num_shards = max(num_shards, corpus.sparkSession.sparkContext.defaultParallelism)
    num_groups = max(math.ceil(queries.count() / group_rows), 1)
    unique_queries = (
        select_valid_vectors(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    )
    search = partial(_search_cell, k, block_size, skip_own)
    hits = (
        _replicate_to_grid(unique_queries, "group", num_groups, "shard", num_shards)
        .groupBy("group", "shard")
        .cogroup(
            _replicate_to_grid(
                select_valid_vectors(corpus), "shard", num_shards, "group", num_groups
            ).groupBy("group", "shard")
        )
        .applyInArrow(
            lambda left, right: search(left, right),
            "query_id long, vec_id long, score long",
        )
    )
    top_hits = top_k(hits, ["query_id"], [Descending("score"), "vec_id"], k)
    return top_hits.select("query_id", "rank", "vec_id", "score")
