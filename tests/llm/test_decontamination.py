"""Tests for benchmark decontamination against brute-force n-gram matching on synthetic data."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from podium.llm.decontamination import (
    OMISSION_MARKER,
    OverlapThresholds,
    decontaminate,
    find_overlap,
)
from podium.llm.queries import compute_benchmark_overlap
from podium.llm.queries_sql import BENCHMARK_OVERLAP
from podium.llm.suffix_automaton import Item, SuffixAutomaton
from podium.sources.scratch import materialize
from tests.helpers import assert_matches_sql, assert_same_rows, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    collect_by_doc_id,
    prose,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = "Which of the twelve rivers flows north into the cold grey sea at last"
WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


def reference_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_all_occurrences(items: list[Item], words: list[bytes]) -> set[tuple]:
    matches = set()
    for item_id, item_words, size in items:
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        starts = (i for i in range(len(words)) if tuple(words[i : i + size]) in ngrams)
        matches |= {(i, i + size, item_id) for i in starts}
    return matches


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.tuples(WORDS, st.integers(1, 5)), max_size=5), WORDS)
def test_suffix_automaton_finds_all_matching_ngrams(item_specs, words):
    items = [Item(str(n), *spec) for n, spec in enumerate(item_specs)]
    matches = SuffixAutomaton(items).occurrences(words)
    actual = {
        (start, end, item_id)
        for start, end, item_ids in matches
        for item_id in item_ids
    }
    assert actual == find_all_occurrences(items, words)


@pytest.mark.parametrize(
    "limits, part_bytes",
    [(OverlapThresholds(), 1 << 20), (OverlapThresholds(4, 0.6), 150)],
)
def test_single_and_multi_pass_overlap_match_brute_force(spark, limits, part_bytes):
    rng = random.Random(1)

    def make_random_text(max_words: int) -> str:
        return "".join(
            rng.choices(["a ", "B-", "é,\n", "A  "], k=rng.randint(3, max_words))
        )

    item_rows = [(n, make_random_text(20)) for n in range(7, 19)]
    item_rows += [item_rows[0], (7, "one"), (None, "ab ab"), (20, None), (21, "?!")]
    texts = [*EDGE_CASE_TEXTS, *(make_random_text(120) for _ in range(40))]
    docs_df = documents(spark, texts)
    benchmark_df = table(spark, item_rows, ITEMS_SCHEMA)
    result_df = find_overlap(docs_df, benchmark_df, limits, "x", part_bytes)

    items = [
        Item(n, reference_words(text), limits.window(len(reference_words(text))))
        for n, text in item_rows
    ]
    for text, overlap in zip(texts, collect_by_doc_id(result_df, "x"), strict=True):
        matches = find_all_occurrences(items, reference_words(text))
        matched_indices = sorted(
            {i for start, end, _ in matches for i in range(start, end)}
        )
        assert (overlap.n_words, overlap.n_hit) == (
            len(words := reference_words(text)),
            len(matched_indices),
        )
        assert overlap["items"] == sorted(
            {str(item_id) for *_, item_id in matches if item_id is not None}
        )
        span_bytes = b" ".join(
            text.encode()[span.start : span.end] for span in overlap.spans
        )
        assert reference_words(span_bytes.decode()) == [
            words[i] for i in matched_indices
        ]


def test_removes_overlapping_spans_and_drops_mostly_contaminated_documents(spark):
    nine_words = QUESTION.rsplit(" ", 5)[0]
    texts = [
        f"{prose(1)} é {QUESTION.upper()}? {prose(2)}",
        f"Quiz: {QUESTION}",
        nine_words,
    ]
    docs_df = documents(spark, [*texts, *EDGE_CASE_TEXTS])
    benchmark_df = table(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    clean_df = decontaminate(docs_df, benchmark_df)

    assert clean_df.columns == docs_df.columns and "Exchange" not in physical_plan(
        clean_df
    )
    assert collect_by_doc_id(clean_df, "text") == [
        f"{prose(1)} é {OMISSION_MARKER}? {prose(2)}",
        nine_words,
        *EDGE_CASE_TEXTS,
    ]
    assert_extra_columns_preserved(clean_df)


def test_multi_pass_matches_single_pass_without_materializing_text(
    spark, as_if_large, monkeypatch
):
    materialized = []

    def materialize_spy(df):
        materialized.append(
            (
                (materialized_df := materialize(df)).schema.simpleString(),
                materialized_df.count(),
            )
        )
        return materialized_df

    monkeypatch.setattr("podium.llm.decontamination.materialize", materialize_spy)
    item_rows = [(n, prose(n, 12)) for n in range(4)]
    contaminated_text = " ".join(f"{prose(10 + n)} {text}" for n, text in item_rows)
    docs_df = documents(
        spark, [*[contaminated_text] * 30, *EDGE_CASE_TEXTS]
    ).selectExpr("*", "map(1, 2) AS digest")
    benchmark_df = table(spark, item_rows, ITEMS_SCHEMA)
    multi_pass_df = decontaminate(docs_df, benchmark_df, part_bytes=100)

    assert len(materialized) > 2 and all(
        "text" not in schema and row_count <= 1 for schema, row_count in materialized
    )
    assert multi_pass_df.dtypes == docs_df.dtypes
    texts = collect_by_doc_id(multi_pass_df, "text")
    assert texts == collect_by_doc_id(decontaminate(docs_df, benchmark_df), "text")
    assert texts[0].count(OMISSION_MARKER) == len(item_rows)
    assert_extra_columns_preserved(multi_pass_df)


def test_span_removal_does_not_create_new_overlap(spark):
    benchmark_df = table(spark, [(1, "red green"), (2, "salt pepper")], ITEMS_SCHEMA)
    clean_df = decontaminate(
        documents(spark, ["some red salt pepper green things"]), benchmark_df
    )
    assert collect_by_doc_id(find_overlap(clean_df, benchmark_df), "overlap.n_hit") == [
        0
    ]


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, [QUESTION])
    benchmark_df = table(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    assert_same_rows(decontaminate(docs_df, table(spark, [], ITEMS_SCHEMA)), docs_df)
    assert decontaminate(documents(spark, []), benchmark_df).collect() == []
    assert (
        decontaminate(documents(spark, []), benchmark_df, part_bytes=50).collect() == []
    )


def test_benchmark_overlap_query_matches_sql(spark, small_dir):
    result_df = compute_benchmark_overlap(spark, small_dir)
    assert_matches_sql(result_df, BENCHMARK_OVERLAP, small_dir)
    assert not result_df.filter("contaminated").isEmpty()
