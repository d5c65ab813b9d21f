"""Tests for SimHash fingerprints and connected components against a brute-force reference."""

import random
import re
from collections import Counter

import pytest
import xxhash

from podium.llm import simhash
from podium.llm.queries import find_simhash_components
from podium.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_components,
)
from tests.helpers import assert_same_rows, fetch_sql_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    prose,
    table,
)


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - 2, 1)) if words else ()
    shingles = Counter(" ".join(words[i : i + 3]) for i in starts)
    hashes = {
        xxhash.xxh64_intdigest(shingle.encode(), 42): n
        for shingle, n in shingles.items()
    }
    bit_counts = [
        sum(n for h, n in hashes.items() if h >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > shingles.total())


def groups(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def expected_components(texts: dict[int, str | None]) -> list[tuple[int, int, int]]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    )
    return [
        (doc_id, fingerprints[doc_id], min(component))
        for component in groups(fingerprints, edges)
        for doc_id in component
    ]


def test_components_match_reference_for_edge_cases_and_exact_and_near_duplicates(
    spark, as_if_large
):
    original = prose(1, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *[original] * 20,
        *(f"{original} {prose(n, 4)}" for n in range(20)),
    ]
    texts += ["ONE", "two words", "Two\x0bwords", "É", "é", *map(prose, range(10))]
    rows = near_duplicate_components(documents(spark, texts)).collect()
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in rows
    ]
    assert_same_rows(unsigned_rows, expected_components(dict(enumerate(texts))))


@pytest.mark.parametrize("max_distance", [1, 3])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, as_if_large, max_distance
):
    rng = random.Random(5)
    config = SimHashConfig(max_distance=max_distance, max_bucket=24)
    dense_cluster = {
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), 5)) for _ in range(300)
    }
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        chain.append(chain[-1] ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = [bits - (bits >> 63 << 64) for bits in dense_cluster | set(chain)]
    fingerprints_df = spark.createDataFrame(
        [(bits,) for bits in fingerprints], "fingerprint long"
    )

    edges = collect_rows(link_fingerprints(fingerprints_df, config))
    similar_pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(a, b) <= max_distance
    ]
    assert set(edges) <= set(similar_pairs) and groups(fingerprints, edges) == groups(
        fingerprints, similar_pairs
    )
    bucket_sizes_df = (
        simhash._assign_buckets(fingerprints_df, config).groupBy("bucket").count()
    )
    assert bucket_sizes_df.selectExpr("max(count)").first()[0] <= config.max_bucket


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    a, b, c, d = (prose(seed, 600) for seed in range(4))
    expected_rows = [(1, a), (3, b), (3, c), (None, d), (7, None)]
    duplicate_rows = [
        (2, a + " more"),
        (None, a),
        (3, b),
        (4, b),
        (None, d),
        (8, ""),
        (9, " \n"),
    ]
    docs_df = table(spark, duplicate_rows + expected_rows, "doc_id long, text string")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df.select("doc_id", "text"), expected_rows)
    assert_extra_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_components(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_simhash_components_query_matches_reference(spark, small_dir):
    texts = dict(fetch_sql_rows(small_dir, "SELECT doc_id, text FROM documents"))
    expected = [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in expected_components(texts)
    ]
    assert_same_rows(find_simhash_components(spark, small_dir), expected)
