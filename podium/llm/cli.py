"""Apply one corpus operator to a Parquet table and write the result to a new folder."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from podium.llm import block_search, html_extraction, quality, secret_scan
from podium.llm.byte_bpe import ByteBpe
from podium.llm.chat import format_conversations
from podium.llm.decontamination import OverlapThresholds, decontaminate
from podium.llm.secret_findings import generate_synthetic_findings
from podium.llm.sharding import write_shards
from podium.llm.simhash import SimHashConfig, drop_near_duplicates
from podium.llm.token_counts import count_tokens
from podium.session import build_session


def _read_parquet(path: str) -> DataFrame:
    return (
        SparkSession.getActiveSession() or build_session("podium llm")
    ).read.parquet(path)


def _cmd_extract(pages: DataFrame, args: Namespace) -> DataFrame:
    """Replace each page's HTML with its main text."""
    labelled = (
        _read_parquet(args.labelled)
        if args.labelled
        else html_extraction.label_by_markup(pages)
    )
    weights = html_extraction.fit_weights(labelled)
    return html_extraction.extract_main_text(pages, weights).drop("html")


def _cmd_filter(docs: DataFrame, args: Namespace) -> DataFrame:
    """Train a quality classifier on a labelled subset and drop low-quality documents."""
    model = quality.fit_quality_model(docs, _read_parquet(args.labels))
    return quality.drop_low_quality(docs, model, args.threshold)


def _cmd_deduplicate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each group of exact or near duplicates."""
    return drop_near_duplicates(
        docs, SimHashConfig(args.shingle_words, args.max_distance)
    )


def _cmd_decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove passages that overlap with benchmark items from the documents."""
    return decontaminate(
        docs,
        _read_parquet(args.benchmark),
        OverlapThresholds(args.words, args.coverage),
    )


def _cmd_redact(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace credentials with a redaction marker."""
    findings = (
        _read_parquet(args.findings)
        if args.findings
        else generate_synthetic_findings(docs.sparkSession)
    )
    forest = secret_scan.fit_secret_forest(findings)
    return secret_scan.redact_secrets(docs, forest, args.path_column)


def _cmd_encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace each text with its token ids, using a tiktoken ranks file."""
    ids = ByteBpe(docs.sparkSession, args.vocabulary).encode("text")
    return docs.withColumn("ids", ids).drop("text")


def _cmd_decode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace each list of token ids with its decoded text."""
    text = ByteBpe(docs.sparkSession, args.vocabulary).decode("ids").cast("string")
    return docs.withColumn("text", text).drop("ids")


def _count(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace each text with its token count, using a tokenizer.json file."""
    return count_tokens(docs, args.vocabulary).drop("text")


def _cmd_chat(messages: DataFrame, args: Namespace) -> DataFrame:
    """Format message rows as training texts with a loss mask."""
    return format_conversations(messages, trained_role=args.trained_role)


def _search(corpus: DataFrame, args: Namespace) -> DataFrame:
    """Find the top-k embeddings by inner product for each query embedding."""
    columns = ["vec_id", block_search.quantize("embedding").alias("vector")]
    queries = _read_parquet(args.queries).select(columns)
    vectors = corpus.select(columns)
    return block_search.search_top_k(queries, vectors, args.k, args.skip_own)


def _cmd_shard(rows: DataFrame, args: Namespace) -> None:
    """Partition the rows into shards and write one folder per shard."""
    write_shards(rows, args.key, args.shards, args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="podium.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *inputs: str, **defaults
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in ("table", *inputs):
            subparser.add_argument(argument)
        subparser.add_argument("output", help="a folder that does not exist yet")
        for option, value in defaults.items():
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag, type=type(value), default=value, help=f"default: {value}"
            )
        return subparser

    extract_parser = add_command("extract", _cmd_extract)
    add_command("filter", _cmd_filter, "labels", threshold=quality.QUALITY_THRESHOLD)
    simhash_defaults = {
        "shingle_words": SimHashConfig.shingle_words,
        "max_distance": SimHashConfig.max_distance,
    }
    add_command("deduplicate", _cmd_deduplicate, **simhash_defaults)
    add_command(
        "decontaminate", _cmd_decontaminate, "benchmark", **vars(OverlapThresholds())
    )
    redact_parser = add_command("redact", _cmd_redact)
    add_command("encode", _cmd_encode, "vocabulary")
    add_command("decode", _cmd_decode, "vocabulary")
    add_command("count", _count, "vocabulary")
    add_command("chat", _cmd_chat, trained_role="assistant")
    search_parser = add_command("search", _search, "queries", k=10)
    add_command("shard", _cmd_shard, key="doc_id", shards=8)

    extract_parser.add_argument(
        "--labelled", help="a table of pages' html and content to learn from"
    )
    redact_parser.add_argument(
        "--findings", help="a table of reviewed findings to learn from"
    )
    redact_parser.add_argument(
        "--path-column", help="the column that tells where a text comes from"
    )
    search_parser.add_argument(
        "--skip-own", action="store_true", help="let no query match its own id"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    result = args.run(_read_parquet(args.table), args)
    if result is not None:
        result.write.parquet(args.output)
