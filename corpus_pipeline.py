"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
`sf_dir` is the data directory, which also holds the `labels` and `benchmark` tables. All stages
except the last preserve the input schema. Null text is treated as empty but stays null, and empty
input produces empty output.

    spark-submit corpus_pipeline.py <data folder> <output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when, xxhash64

from podium.llm.byte_bpe import ByteBpe
from podium.llm.columns import temp_column_name, text_bytes
from podium.llm.decontamination import decontaminate
from podium.llm.pretokenizer import tokenizer_file
from podium.llm.quality import drop_low_quality
from podium.llm.queries import (
    ENCODING_VOCABULARY,
    fit_corpus_quality_model,
    read_corpus_table,
)
from podium.llm.secret_findings import generate_synthetic_findings
from podium.llm.secret_scan import fit_secret_forest, redact_secrets
from podium.llm.simhash import drop_near_duplicates
from podium.session import build_session
from podium.sources.scratch import materialize, release
from podium.sources.stored import StoredTable


def _apply_operator(docs: DataFrame, operator, *args) -> DataFrame:
    """Apply an operator that may rewrite `text`, and recompute `n_chars` for changed rows."""
    hash_col = temp_column_name(docs)
    transformed = operator(docs.withColumn(hash_col, xxhash64("text")), *args)
    is_unchanged = col(hash_col) == xxhash64("text")
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return transformed.withColumn("n_chars", n_chars).drop(hash_col)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in `sf_dir`."""
    return drop_low_quality(docs, fit_corpus_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop mostly contaminated documents."""
    return _apply_operator(
        docs, decontaminate, read_corpus_table(spark, sf_dir, "benchmark")
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker. No documents are dropped."""
    return _apply_operator(
        docs,
        redact_secrets,
        fit_secret_forest(generate_synthetic_findings(spark)),
        "source",
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, token count and whether the round trip is lossless."""
    tokenizer = ByteBpe(spark, tokenizer_file(ENCODING_VOCABULARY))
    return docs.select(
        "doc_id", "text", tokenizer.round_trip("text").alias("trip")
    ).select(
        "doc_id",
        "trip.ids",
        size("trip.ids").cast("long").alias("n_tokens"),
        (col("trip.decoded") == text_bytes("text")).alias("lossless"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("secret_scan", remove_secrets),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing intermediates as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        stage_output = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = stage_output
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line and write its result."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a folder for the token ids; a rerun replaces them"
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    StoredTable(spark, args.output).replace(run(spark, args.data_dir))


if __name__ == "__main__":
    main()
