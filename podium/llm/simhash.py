"""Near-duplicate detection with 64-bit SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Two fingerprints within Hamming distance d match on at least one of d + 1 blocks, so only those that
share a block are compared. Fingerprints are deduplicated first, oversized buckets are split again
on their remaining bits, and each bucket emits a spanning forest instead of all matching pairs.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from podium.llm.columns import temp_column_name, text_bytes
from podium.llm.workers import make_row_udf
from podium.operators.graphs import connected_components
from podium.operators.joins import skew_join
from podium.sources.scratch import materialize, materialize_and_measure

SEED = 42

_SHINGLE_BATCH_SIZE = (1 << 16) - 1


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle size and maximum Hamming distance for near-duplicate detection.

    `max_bucket` limits how many fingerprints are compared pairwise at once. It affects performance
    only, never the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    max_bucket: int = 512


def _fingerprint(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(itertools.islice(words, n, None) for n in range(size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), signed=True)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash, the bitwise majority of its XXH64 shingle hashes, as a signed long.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a
    shingle is treated as one shingle, and a text without words has fingerprint zero.
    """
    return make_row_udf(partial(_fingerprint, shingle_words), pa.int64())(
        text_bytes(text)
    )


def _split_bit_masks(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of an integer round-robin across `num_masks` masks."""
    single_bit_masks = transform(
        sequence(lit(0), lit(63)),
        lambda n: call_function("shiftleft", lit(1).cast("long"), n),
    )
    set_bits = F.filter(single_bit_masks, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % num_masks == block)
        return aggregate(
            block_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(num_masks - 1)), build_mask)


def _assign_buckets(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return `bucket`, `fingerprint` rows such that every near-duplicate pair shares a small bucket.

    A pair in an oversized bucket can differ only in bits that vary within that bucket, so the
    pigeonhole principle applies again to those bits. Fewer bits vary at each level of splitting.
    """
    num_blocks = config.max_distance + 1
    # A bucket with more than 2^d distinct members has a differing bit for each of its d + 1 blocks.
    max_bucket_size = max(config.max_bucket, 1 << config.max_distance)
    masks = np.array(
        [sum(1 << bit for bit in range(n, 64, num_blocks)) for n in range(num_blocks)],
        "u8",
    )
    blocks = lit(masks.view(np.int64).tolist())
    members = fingerprints.withColumns({"bucket": lit(0), "blocks": blocks})
    finalized = []
    while True:
        members = members.withColumn("block", explode("blocks")).selectExpr(
            "xxhash64(bucket, block, fingerprint & block) AS bucket", "fingerprint"
        )
        bucket_stats = members.groupBy("bucket").agg(
            count("*").alias("size"),
            expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("differing"),
        )
        oversized = bucket_stats.filter(col("size") > max_bucket_size)
        oversized = oversized.select(
            "bucket", _split_bit_masks(col("differing"), num_blocks).alias("blocks")
        )
        oversized, num_oversized = materialize_and_measure(oversized, count("*"))
        if not num_oversized:
            return reduce(DataFrame.unionByName, finalized, members)
        joined = materialize(skew_join(members, oversized, ["bucket"], "left"))
        finalized.append(joined.filter("blocks IS NULL").drop("blocks"))
        members = joined.filter("blocks IS NOT NULL")


def _find_spanning_edges(
    max_distance: int, members: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of a bucket's near-duplicate graph, using breadth-first search."""
    bits = members.view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    unvisited = adjacency.sum(axis=1) > 1
    while unvisited.any():
        queue = [unvisited.argmax()]
        unvisited[queue] = False
        for node in queue:
            neighbours = np.flatnonzero(adjacency[node] & unvisited)
            unvisited[neighbours] = False
            queue.extend(neighbours)
            yield from zip(itertools.repeat(members[node]), members[neighbours])


def link_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges `a`, `b` spanning the near-duplicate graph. `fingerprint` must be distinct."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, offsets = batch[0].values.to_numpy(), batch[0].offsets.to_pylist()
            edges = [
                edge
                for start, end in itertools.pairwise(offsets)
                for edge in _find_spanning_edges(
                    config.max_distance, members[start:end]
                )
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
            )

    buckets = _assign_buckets(fingerprints.select("fingerprint"), config).groupBy(
        "bucket"
    )
    bucket_members = buckets.agg(
        sort_array(collect_list("fingerprint")).alias("members")
    )
    candidates = bucket_members.filter(F.size("members") > 1).select("members")
    return candidates.mapInArrow(verify_candidates, "a long, b long")


def _with_component_id(df: DataFrame, config: SimHashConfig) -> DataFrame:
    """Add `leader`, the lowest `member` in each row's connected component.

    Expects a materialized DataFrame with `member` and `fingerprint` columns.
    """
    aggregations = [F.min("member").alias("leader"), count("*").alias("copies")]
    fingerprints = materialize(df.groupBy("fingerprint").agg(*aggregations))
    edges = link_fingerprints(fingerprints, config)
    labels = connected_components(edges).toDF("fingerprint", "label")
    min_leader = F.min("leader").alias("leader")
    leaders = fingerprints.join(labels, "fingerprint").groupBy("label").agg(min_leader)
    linked = skew_join(labels, leaders, ["label"]).select("fingerprint", "leader")
    # Omit singletons (one row, no edges) from the lookup. They are the common case, and each
    # defaults to being its own leader.
    leader_lookup = linked.union(fingerprints.filter("copies > 1").drop("copies"))
    leader_lookup = materialize(leader_lookup.groupBy("fingerprint").agg(min_leader))
    joined = skew_join(df, leader_lookup, ["fingerprint"], "left")
    return joined.withColumn("leader", coalesce("leader", "member"))


def near_duplicate_components(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, its component's lowest id.

    Rows with a null id still connect other rows; a component of only such rows has a null id.
    """
    fingerprint_col = fingerprint("text", config.shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(col("doc_id").alias("member"), fingerprint_col)
    )
    return _with_component_id(fingerprints, config).selectExpr(
        "member AS doc_id", "fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per component, unchanged: the one with the lowest `doc_id`.

    Null ids sort last. Ties between rows with the same id and text are broken arbitrarily.
    """
    row_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("digest")
    )
    fingerprint_col = fingerprint("text", config.shingle_words).alias("fingerprint")
    key_counts = (
        docs.select(row_key.alias("member"), fingerprint_col)
        .groupBy("member", "fingerprint")
        .count()
    )
    components = _with_component_id(materialize(key_counts), config)
    key_col = temp_column_name(docs)
    duplicate_keys, num_duplicated_leaders = materialize_and_measure(
        components.filter("member != leader OR count > 1").selectExpr(
            f"member AS {key_col}", "member = leader AS repeated"
        ),
        count_if("repeated"),
    )
    keyed_docs = docs.withColumn(key_col, row_key)
    deduplicated = keyed_docs.join(duplicate_keys.select(key_col), key_col, "left_anti")
    if num_duplicated_leaders:
        duplicated_leaders = keyed_docs.join(
            duplicate_keys.filter("repeated").select(key_col), key_col, "left_semi"
        )
        deduplicated = deduplicated.union(duplicated_leaders.dropDuplicates([key_col]))
    return deduplicated.drop(key_col)
