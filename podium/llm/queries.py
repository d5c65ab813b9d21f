"""Corpus operators packaged as full-table queries that take `(spark, data_dir)`."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from podium.llm import block_search, html_extraction, quality, secret_scan, sharding
from podium.llm.attention import GatedAttention
from podium.llm.byte_bpe import ByteBpe
from podium.llm.columns import text_bytes
from podium.llm.decontamination import find_overlap
from podium.llm.pretokenizer import tokenizer_file
from podium.llm.secret_findings import generate_synthetic_findings
from podium.llm.simhash import near_duplicate_components
from podium.llm.token_counts import count_tokens
from podium.sources.tables import table_path

ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def compute_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_overlap(docs, read_corpus_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        size("overlap.items").cast("long").alias("n_items"),
        sha2(array_join("overlap.items", ","), 256).alias("items_sha256"),
        (col("overlap.n_hit") > 0).alias("contaminated"),
    )


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> GatedAttention:
    """Fit the corpus quality model, holding out a fifth of the labels for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_holdout())
    return quality.fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.score_quality(
        docs, fit_corpus_quality_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "quality.score",
        (col("quality.score") >= quality.QUALITY_THRESHOLD)
        .cast("int")
        .alias("predicted"),
    )


def find_nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Return the ten nearest embeddings for each id that is a multiple of `query_every`."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", block_search.quantize("embedding").alias("vector")
    )
    return block_search.search_top_k(
        vectors.filter(col("vec_id") % query_every == 0), vectors
    )


def find_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate secrets, their predicted labels and the redacted text."""
    forest = secret_scan.fit_secret_forest(generate_synthetic_findings(spark))
    docs = read_corpus_table(spark, data_dir, "documents")
    return secret_scan.scan_secrets(docs, forest, path="source").select(
        "doc_id",
        size("findings").cast("long").alias("n_candidates"),
        size(array_remove("findings.is_secret", False)).cast("long").alias("n_secrets"),
        "findings",
        secret_scan.redact_text(col("text"), col("findings")).alias("text"),
    )


def _sha256(data) -> str:
    return hashlib.sha256(data).hexdigest()


def _round_trip_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        ids, decoded = batch.field("ids"), batch.field("decoded")
        digests = {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids_sha256": [_sha256(row.values.to_numpy().astype("<u4")) for row in ids],
            "decoded_sha256": [_sha256(row.as_buffer()) for row in decoded],
        }
        yield pa.record_batch(digests).to_struct_array()


def compute_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    codec = ByteBpe(spark, tokenizer_file(ENCODING_VOCABULARY, tokenizer_dir))
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    digests = arrow_udf(_round_trip_digests, schema)(codec.round_trip("text"))
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", digests.alias("digests")).select("doc_id", "digests.*")


def assign_document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling to `num_shards + 1`."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes("text")).cast("long") + 1).alias("size"),
        crc32(text_bytes("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(docs, "doc_id", num_shards)
    return sharded.withColumn(
        "grown_shard", sharding.shard_for_key(col("doc_id"), num_shards + 1)
    )


def extract_corpus_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    weights = html_extraction.fit_weights(html_extraction.label_by_markup(pages))
    return html_extraction.extract_main_text(pages, weights).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def find_simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the lowest id in its near-duplicate component."""
    components = near_duplicate_components(
        read_corpus_table(spark, data_dir, "documents")
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def compute_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    max_tokens: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `max_tokens`."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(
        docs, tokenizer_file(COUNTING_VOCABULARY, tokenizer_dir)
    ).select(
        "doc_id",
        length(text_bytes("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > max_tokens).alias("over_limit"),
    )
