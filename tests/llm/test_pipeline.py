"""Per-stage and end-to-end tests for the corpus pipeline on sample and synthetic documents."""

import pytest

import corpus_pipeline
from podium.llm.decontamination import OMISSION_MARKER
from podium.llm.secret_scan import REDACTION_MARKER
from podium.sources.scratch import materialize
from tests.helpers import fetch_sql_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    needs_tokenizers,
    table,
)

pytestmark = needs_tokenizers

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)
# Dummy value for testing, not a real credential.
SECRET = "5d41be02ac4b2a76b9719d911017c592f0e3a8c4"


def test_each_stage_applies_expected_changes_and_preserves_clean_documents(
    spark, medium_dir
):
    [(benchmark_text,)] = fetch_sql_rows(
        medium_dir, "SELECT rtrim(max(text), '.') FROM benchmark"
    )
    texts_sql = "SELECT text FROM conversations WHERE length(text) > 1500 ORDER BY hash(text) LIMIT 4"
    clean_text, duplicate_text, overlap_prefix, secret_prefix = (
        text for (text,) in fetch_sql_rows(medium_dir, texts_sql)
    )
    texts = {
        0: clean_text,
        1: " ".join(f"{word}!!" for word in clean_text.upper().split()),
        2: duplicate_text,
        3: duplicate_text.replace(" ", "  ", 1),
        4: f"{overlap_prefix} {benchmark_text}.",
        5: f'{secret_prefix} token = "{SECRET}"',
    }
    docs_df = table(
        spark,
        [(doc_id, t, "en", "web", len(t)) for doc_id, t in texts.items()],
        DOCUMENTS_SCHEMA,
    )
    expected_changes = [
        {1: None},
        {3: None},
        {4: f"{overlap_prefix} {OMISSION_MARKER}."},
    ]
    expected_changes.append({5: texts[5].replace(SECRET, REDACTION_MARKER)})

    for (_, stage), change in zip(corpus_pipeline.STAGES, expected_changes):
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, medium_dir))
        texts = {doc_id: text for doc_id, text in (texts | change).items() if text}
        assert docs_df.dtypes == input_df.dtypes
        actual = {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()}
        assert actual == {doc_id: (text, len(text)) for doc_id, text in texts.items()}
    encoded_rows = corpus_pipeline.encode(spark, docs_df, medium_dir).collect()
    assert sorted(row.doc_id for row in encoded_rows) == sorted(texts)
    assert all(
        row.lossless and row.n_tokens == len(row.ids) > 0 for row in encoded_rows
    )


@pytest.mark.parametrize("name", STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, small_dir, name):
    [(clean_text,)] = fetch_sql_rows(
        small_dir, "SELECT max_by(text, length(text)) FROM conversations"
    )
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, clean_text])
    ]
    rows += [rows[-1], (None, None, None, None, None)]
    result_df = materialize(
        STAGES[name](spark, table(spark, rows, DOCUMENTS_SCHEMA), small_dir)
    )
    if "text" in result_df.columns:
        assert {tuple(row)[:5] for row in result_df.collect()} <= set(rows)
        assert_extra_columns_preserved(result_df)
    else:
        assert [row.lossless for row in result_df.collect()] == [True] * len(rows)
    assert (
        STAGES[name](spark, table(spark, [], DOCUMENTS_SCHEMA), small_dir).collect()
        == []
    )


def test_full_pipeline_deduplicates_and_retains_most_documents(spark, small_dir):
    texts = dict(fetch_sql_rows(small_dir, "SELECT doc_id, text FROM documents"))
    retained_texts = [
        texts[row.doc_id] for row in corpus_pipeline.run(spark, small_dir).collect()
    ]
    assert (
        0.7 * len(texts)
        < len(set(retained_texts))
        == len(retained_texts)
        < len(set(texts.values()))
    )
