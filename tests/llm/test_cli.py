"""Tests for the corpus CLI, chaining the output of one command into the next."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from podium.llm.cli import main
from podium.llm.pretokenizer import tokenizer_file
from tests.helpers import assert_same_rows, fetch_sql_rows
from tests.llm.corpus import needs_tokenizers


@pytest.fixture
def run(spark, small_dir, tmp_path):
    """Return a CLI runner that writes to `{out}/<name>`; `{data}` is the sample data directory."""

    def run_command(name: str, *args: str) -> DataFrame:
        output_path = str(tmp_path / name)
        main(
            [
                name,
                *(arg.format(data=small_dir, out=tmp_path) for arg in args),
                output_path,
            ]
        )
        return spark.read.parquet(output_path)

    return run_command


def test_cleaning_commands_can_be_chained(run, small_dir):
    [(doc_count,)] = fetch_sql_rows(small_dir, "SELECT count(*) FROM documents")
    filtered_df = run("filter", "{data}/documents.parquet", "{data}/labels.parquet")
    deduped_df = run("deduplicate", "{out}/filter")
    clean_df = run("decontaminate", "{out}/deduplicate", "{data}/benchmark.parquet")
    redacted_df = run("redact", "--path-column", "source", "{out}/decontaminate")
    sharded_df = run("shard", "--shards", "3", "{out}/redact")
    assert (
        doc_count
        > filtered_df.count()
        > deduped_df.count()
        >= clean_df.count()
        == redacted_df.count()
        > doc_count / 2
    )
    assert_same_rows(sharded_df.drop("shard"), redacted_df)
    assert_same_rows(sharded_df.select("shard").distinct(), [(0,), (1,), (2,)])


@needs_tokenizers
def test_extracted_text_round_trips_through_encode_and_decode(run):
    ranks_path, merges_path = map(
        tokenizer_file, ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"]
    )
    texts_df = run("extract", "{data}/pages.parquet")
    token_counts_df = run("encode", "{out}/extract", ranks_path).selectExpr(
        "page_id", "url", "size(ids)"
    )
    assert_same_rows(run("decode", "{out}/encode", ranks_path), texts_df)
    assert_same_rows(run("count", "{out}/extract", merges_path), token_counts_df)


def test_search_returns_a_hit_for_every_query(run, small_dir):
    hits_df = run(
        "search", "--k", "1", "--skip-own", *["{data}/embeddings.parquet"] * 2
    )
    query_ids_df = hits_df.filter("query_id != vec_id").select("query_id")
    assert_same_rows(
        query_ids_df, fetch_sql_rows(small_dir, "SELECT vec_id FROM embeddings")
    )


def test_does_not_overwrite_existing_output(run, small_dir):
    formatted_df = run("chat", "{data}/conversations.parquet").select("conv_id")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("chat", "{data}/conversations.parquet")
    assert_same_rows(
        formatted_df,
        fetch_sql_rows(small_dir, "SELECT DISTINCT conv_id FROM conversations"),
    )
