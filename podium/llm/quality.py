"""A multiple-instance quality classifier that learns passage weights from document labels.

Executors extract features for each passage. A small gated-attention network, trained on a bounded
sample, weights the passages and scores their pooled encoding. Scoring requires no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, length, xxhash64

from podium.llm.attention import GatedAttention
from podium.llm.columns import temp_column_name, text_bytes
from podium.llm.passages import N_FEATURES, extract_passage_features
from podium.llm.sampling import sample_by_key
from podium.llm.workers import make_row_udf
from podium.operators.joins import skew_join
from podium.sources.scratch import materialize

QUALITY_THRESHOLD = 0.3

_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "attention": pa.list_(pa.float32())}
)


def _pack_passage_features(text: bytes) -> bytes:
    return extract_passage_features(text).astype(np.float16).tobytes()


def _sample_training_bags(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int,
    max_passages: int,
) -> DataFrame:
    """Sample documents within both limits, returning `label`, packed `passages` and the sort key `lot`."""
    doc_labels = labels.filter(col(label_col).cast("double").between(0, 1)).groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(avg(col(label_col).cast("double")).alias("label"))
    doc_labels = materialize(
        skew_join(docs.select("doc_id"), doc_labels, ["doc_id"]).distinct()
    )
    # Safe to broadcast: one row per id, and at most `max_documents` ids.
    sampled_labels = broadcast(sample_by_key(doc_labels, "doc_id", max_documents))
    texts = docs.select("doc_id", text_bytes("text").alias("text")).join(
        sampled_labels, "doc_id"
    )
    bags = materialize(
        texts.distinct().select(
            xxhash64("doc_id", "text").alias("lot"),
            "label",
            make_row_udf(_pack_passage_features, pa.binary())("text").alias("passages"),
        )
    )
    sizes = bags.select("lot", (length("passages") / (2 * N_FEATURES)).alias("size"))
    sizes = (
        sizes.filter(col("size") <= max_passages).orderBy("lot").limit(max_documents)
    )
    sizes = sizes.withColumn("so_far", F.sum("size").over(Window.orderBy("lot")))
    return bags.join(
        broadcast(sizes.filter(col("so_far") <= max_passages)), "lot", "left_semi"
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 8_000,
    max_passages: int = 100_000,
    steps: int = 1_200,
) -> GatedAttention:
    """Fit the network on the `text` of the documents whose `doc_id` has a label of 0 or 1.

    The sample is capped at `max_documents` whole documents and `max_passages` total passages, at
    about 0.5 KB per passage. Null ids and labels are dropped, rows are deduplicated and conflicting
    labels are averaged. With no labels, the model scores every document 0.5.
    """
    sample = _sample_training_bags(
        docs, labels, label_col, max_documents, max_passages
    ).toArrow()
    sample = sample.sort_by("lot")
    bags = [
        np.frombuffer(packed.as_buffer(), np.float16).reshape(-1, N_FEATURES)
        for packed in sample["passages"]
    ]
    model = GatedAttention(N_FEATURES)
    if bags:
        model.fit(bags, sample["label"].to_numpy(), steps)
    return model


def score_quality(
    docs: DataFrame, model: GatedAttention, output: str = "quality"
) -> DataFrame:
    """Add a struct with the `score` of each `text`, from 0 to 1, and each passage's `attention`.

    The score depends only on the text. A null or empty text is scored as one empty passage.
    """

    def predict(text: bytes) -> tuple[float, np.ndarray]:
        result = model.forward([extract_passage_features(text)])
        return result.score[0], result.attention.astype(np.float32)

    return docs.withColumn(
        output, make_row_udf(predict, _PREDICTION_TYPE)(text_bytes("text"))
    )


def drop_low_quality(
    docs: DataFrame, model: GatedAttention, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score at least `threshold`, with their columns unchanged."""
    quality_col = temp_column_name(docs)
    return (
        score_quality(docs, model, quality_col)
        .filter(col(quality_col)["score"] >= threshold)
        .drop(quality_col)
    )
