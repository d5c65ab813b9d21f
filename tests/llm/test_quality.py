"""Tests for the quality classifier's gradients, attention weights and held-out accuracy."""

import zlib

import numpy as np
import pytest

from podium.llm import passages, quality
from podium.llm.attention import GatedAttention
from podium.llm.quality import drop_low_quality, fit_quality_model, score_quality
from podium.llm.queries import compute_quality_scores, read_corpus_table
from tests.helpers import assert_same_rows, fetch_sql_rows, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    collect_by_doc_id,
    prose,
    table,
)

LABELS_SCHEMA = "doc_id long, quality int"
# Synthetic spam, about one passage long.
SPAM_TEXT = " BUY NOW!!! $$$ 100% FREE" * 20


def make_text_with_spam(seed: int) -> str:
    return f"{prose(seed, 250)}{SPAM_TEXT} {prose(-seed, 250)}"


@pytest.fixture(scope="module")
def model(spark):
    texts = [prose(n, 500) if n % 2 else make_text_with_spam(n) for n in range(120)]
    labels = [(n, n % 2) for n in range(120)] + [(1, 1), (None, 0), (2, None), (999, 1)]
    docs_df = documents(spark, texts)
    return fit_quality_model(
        docs_df.union(docs_df), table(spark, labels, LABELS_SCHEMA), steps=200
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = GatedAttention(5)
    labels = np.array([1.0, 0.0, 1.0])
    network.weights["c"] = rng.normal(size=network.weights["c"].shape)
    bags = [rng.normal(size=(size, 5)) for size in (1, 4, 2)]

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.forward(bags).score)).mean()

    for name, gradient in network.gradients(bags, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        network.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_single_spam_passage_lowers_score_and_gets_highest_attention(spark, model):
    clean_result, spam_result = collect_by_doc_id(
        score_quality(
            documents(spark, [prose(500, 500), make_text_with_spam(501)]), model
        ),
        "quality",
    )
    assert clean_result.score > 0.9 and spam_result.score < 0.1
    assert sum(spam_result.attention) == pytest.approx(1)
    assert (
        abs(np.argmax(spam_result.attention) - (len(spam_result.attention) - 1) / 2)
        <= 1
    )


def test_edge_case_scores_are_in_range_and_depend_only_on_text(spark, model):
    scores = collect_by_doc_id(
        score_quality(documents(spark, EDGE_CASE_TEXTS), model), "quality.score"
    )
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] and scores[4] == scores[5]


def test_drops_low_quality_documents_and_preserves_other_rows(spark, model):
    docs_df = documents(spark, [prose(600, 500), make_text_with_spam(601)])
    filtered_df = drop_low_quality(docs_df, model)
    assert_same_rows(filtered_df, docs_df.filter("doc_id = 0"))
    assert_extra_columns_preserved(filtered_df)
    assert "Exchange" not in physical_plan(filtered_df)
    assert drop_low_quality(documents(spark, []), model).collect() == []


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, ["a", None])
    untrained_model = fit_quality_model(docs_df, table(spark, [], LABELS_SCHEMA))
    assert collect_by_doc_id(
        score_quality(docs_df, untrained_model), "quality.score"
    ) == [0.5, 0.5]


@pytest.mark.parametrize(
    "max_documents, max_passages, sampled", [(5, 100, 5), (30, 7, 7)]
)
def test_training_sample_respects_document_and_passage_limits(
    spark, max_documents, max_passages, sampled
):
    docs_df = documents(spark, [prose(n, 20) for n in range(40)])
    labels_df = table(spark, [(n, 1) for n in range(40)], LABELS_SCHEMA)
    bags_df = quality._sample_training_bags(
        docs_df, labels_df, "quality", max_documents, max_passages
    )
    assert bags_df.count() == sampled


def test_feature_extraction_does_not_truncate_long_text():
    prefix = prose(1, 1000).encode() * 200
    plain_features, spam_features = (
        passages.extract_passage_features(prefix + suffix)
        for suffix in (b"a" * 500, b"$" * 500)
    )
    assert len(plain_features) >= len(prefix) / passages.PASSAGE_BYTES
    assert (plain_features[0] == spam_features[0]).all() and (
        plain_features[-1] != spam_features[-1]
    ).any()


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    rows = compute_quality_scores(spark, medium_dir).collect()
    labels = dict(fetch_sql_rows(medium_dir, "SELECT doc_id, quality FROM labels"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97

    read_corpus_table(spark, medium_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    read_corpus_table(spark, medium_dir, "labels").selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(compute_quality_scores(spark, str(tmp_path)), rows)
