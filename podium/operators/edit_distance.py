"""Exact edit-distance self-join that avoids all-pairs comparison within large blocks.

Each text is split into segments. Two edits affect at most two of them, so a matching text contains
all the others, slightly shifted. Texts are therefore only compared if they share a signature of
those segments, which covers most of their length. This extends the partition filter of Li, Deng,
Wang and Feng (2011).

Each text has about seventy signatures. For small blocks, comparing all pairs is cheaper than
shuffling the signatures.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, levenshtein, struct, when, xxhash64

from podium.operators.joins import PairJoin, skew_join
from podium.sources.scratch import materialize

MAX_EDITS = 2

_SIGNATURES_PER_TASK = 1_000_000
_COMPARISONS_PER_TASK = 2_000_000
_TEXTS_PER_TASK = 100_000


def _enumerate_alignments(num_segments: int) -> Iterator[tuple[int, int, int, int]]:
    """Yield every alignment by which two edits can produce a text of equal or greater length.

    Each holds the two edited segments, the shift of the text between them and the length increase.
    """
    for first, second in combinations(range(num_segments), 2):
        shifts = range(-1, MAX_EDITS + 1) if second > first + 1 else [0]
        for shift in shifts:
            for length_delta in range(MAX_EDITS + 1):
                if abs(shift) + abs(length_delta - shift) <= MAX_EDITS:
                    yield first, second, shift, length_delta


def _compute_signatures(
    texts: DataFrame, num_segments: int, alignments: Sequence[tuple]
) -> DataFrame:
    """For each alignment, hash the substrings that would be unchanged from the shorter original."""
    alignments_sql = ", ".join(f"struct{alignment}" for alignment in alignments)
    aligned_df = texts.selectExpr(
        "*",
        "length(text) AS size",
        f"inline(array({alignments_sql})) AS (first, second, shift, growth)",
    )
    offsets_df = aligned_df.selectExpr(
        "*",
        f"int((size - growth) * first div {num_segments}) AS head_end",
        f"int((size - growth) * (first + 1) div {num_segments}) AS middle_start",
        f"int((size - growth) * second div {num_segments}) AS middle_end",
        f"int((size - growth) * (second + 1) div {num_segments}) AS tail_start",
    )
    signature_expr = """xxhash64(
        block, size - growth, first, second,
        left(text, head_end),
        substring(text, middle_start + shift + 1, middle_end - middle_start),
        substring(text, tail_start + growth + 1))"""
    return offsets_df.selectExpr("key", f"{signature_expr} AS signature")


def _generate_all_pairs(
    texts: DataFrame, block_keys: Sequence[str], num_texts: int, num_pairs: int
) -> DataFrame:
    """Generate all pairs within each block; `num_texts` and `num_pairs` set the partition count."""
    num_partitions = (
        max(num_texts // _TEXTS_PER_TASK, num_pairs // _COMPARISONS_PER_TASK) + 1
    )
    partitioned_df = texts.repartition(num_partitions, *block_keys)
    right_df = partitioned_df.toDF(*block_keys, "text_b").hint("merge")
    return (
        partitioned_df.toDF(*block_keys, "text_a")
        .join(right_df, list(block_keys))
        .filter("text_a < text_b")
    )


def _generate_pairs_by_signature(
    texts: DataFrame, block_keys: Sequence[str], num_texts: int, num_segments: int
) -> DataFrame:
    """Generate candidate pairs of texts that share a block and a signature."""
    alignments = list(_enumerate_alignments(num_segments))
    unshifted_alignments = [
        alignment for alignment in alignments if alignment[2:] == (0, 0)
    ]
    keyed_df = texts.withColumn("key", xxhash64(*block_keys, "text"))
    # Spark would size partitions by text count, but each task holds all its signatures to count them.
    num_partitions = math.ceil(
        num_texts * (len(alignments) + len(unshifted_alignments)) / _SIGNATURES_PER_TASK
    )
    hashed_df = keyed_df.select("key", xxhash64(*block_keys).alias("block"), "text")
    hashed_df = hashed_df.repartition(num_partitions, "block", "text")

    index_signatures = _compute_signatures(
        hashed_df, num_segments, unshifted_alignments
    ).toDF("original", "signature")
    probe_signatures = _compute_signatures(hashed_df, num_segments, alignments)
    candidates = materialize(
        PairJoin(probe_signatures, index_signatures, ["signature"])
        # Force a sort-merge join: Spark's size estimate misses the fan-out, so it might broadcast.
        .join(probe_signatures, index_signatures.hint("merge"))
        .filter("key != original")
        .selectExpr("least(key, original) AS key_a", "greatest(key, original) AS key_b")
        .distinct()
    )
    left_df = skew_join(
        candidates, keyed_df.toDF(*block_keys, "text_a", "key_a"), ["key_a"]
    )
    right_df = keyed_df.select(struct(*block_keys), "text", "key").toDF(
        "block", "text_b", "key_b"
    )
    return (
        skew_join(left_df, right_df, ["key_b"], like=candidates)
        .filter(struct(*block_keys) == col("block"))
        .select(*block_keys, "text_a", "text_b")
    )


def close_texts(
    rows: DataFrame,
    block_keys: Sequence[str],
    text: str,
    num_segments: int = 5,
    small_block: int = 128,
) -> DataFrame:
    """Find all pairs of texts within a block with a Levenshtein distance of at most two.

    Returns the `block_keys` columns, `text_a`, `text_b` and `distance`. Each unordered pair of
    distinct texts appears once, as does each self-pair. A higher `num_segments` makes signatures
    more selective and more numerous, and blocks of up to `small_block` texts use all-pairs
    comparison instead. Neither setting affects the result.
    """
    distinct_texts = materialize(
        rows.select(*block_keys, col(text).alias("text")).dropna().distinct()
    )
    block_sizes = materialize(
        distinct_texts.groupBy(*block_keys).agg(count("*").alias("_size"))
    )
    block_size = col("_size")
    is_large = block_size > small_block
    block_stats = block_sizes.agg(
        F.sum(when(is_large, block_size)),
        F.sum(when(~is_large, block_size)),
        F.sum(when(~is_large, expr("_size * (_size - 1) div 2"))),
    )
    num_large_block_texts, num_small_block_texts, num_comparisons = (
        total or 0 for total in block_stats.first()
    )

    if num_large_block_texts:
        large_blocks = materialize(block_sizes.filter(is_large).select(*block_keys))
        small_block_texts = skew_join(
            distinct_texts, large_blocks, block_keys, "left_anti"
        )
        large_block_texts = materialize(
            skew_join(distinct_texts, large_blocks, block_keys, "left_semi")
        )
        candidates = _generate_all_pairs(
            small_block_texts, block_keys, num_small_block_texts, num_comparisons
        ).unionByName(
            _generate_pairs_by_signature(
                large_block_texts, block_keys, num_large_block_texts, num_segments
            )
        )
    else:
        candidates = _generate_all_pairs(
            distinct_texts, block_keys, num_small_block_texts, num_comparisons
        )
    pairs = (
        candidates.filter(f"abs(length(text_a) - length(text_b)) <= {MAX_EDITS}")
        .withColumn("distance", levenshtein("text_a", "text_b", MAX_EDITS))
        .filter("distance > 0")
    )
    return pairs.unionByName(
        distinct_texts.selectExpr(
            *block_keys, "text AS text_a", "text AS text_b", "0 AS distance"
        )
    )
