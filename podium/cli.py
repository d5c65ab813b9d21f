"""Command-line interface for `python -m podium` and `spark-submit podium/__main__.py`."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from podium.coding.reports import REPORTS
from podium.games.data import Games
from podium.games.jobs import (
    load_editions,
    load_with_inferred_schema,
    run_medal_rankings,
)
from podium.games.summaries import run_sql
from podium.plans import catalog
from podium.session import build_session
from podium.sources.brokers import TOPICS, Broker, FolderBroker, KafkaBroker, Topics
from podium.sources.schemas import GAMES_TABLES
from podium.sources.stored import StoredTable, read_output
from podium.streaming.consumers import log_to_reports, report_on_topic
from podium.streaming.router import Log, route_log

_KAFKA_PREFIX = "kafka://"
_LOG_READERS = {"text": Log.of_text, "parquet": Log.of_parquet}
_MAX_ROWS_SHOWN = 20


def _create_broker(spark: SparkSession, address: str) -> Broker:
    if address.startswith(_KAFKA_PREFIX):
        return KafkaBroker(spark, address.removeprefix(_KAFKA_PREFIX))
    return FolderBroker(spark, address)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        StoredTable(result.sparkSession, output).replace(result)
    else:
        result.show(_MAX_ROWS_SHOWN, truncate=False)


def _cmd_query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    query = catalog()[args.name]
    if args.output and "output" in inspect.signature(query).parameters:
        query(spark, args.data_dir, output=args.output).show(_MAX_ROWS_SHOWN)
    else:
        _write_or_show(query(spark, args.data_dir), args.output)


def _cmd_sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over the views athletes, coaches, medals and awards."""
    _write_or_show(
        run_sql(Games.load(spark, args.data_dir), args.statement), args.output
    )


def _cmd_medal_rankings(spark: SparkSession, args: Namespace) -> None:
    """Write the report of best athletes and top coaches from five CSV files."""
    files = [getattr(args, name) for name in GAMES_TABLES]
    run_medal_rankings(spark, *files, args.output, args.multiline)


def _cmd_load_athletes(spark: SparkSession, args: Namespace) -> None:
    """Load or reload the athlete CSV file of one year."""
    load_editions(spark, {args.year: args.file}, args.output, args.multiline)


def _cmd_load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load five CSV files with types inferred from their text, and print their profile."""
    files = [getattr(args, name) for name in GAMES_TABLES]
    load_with_inferred_schema(spark, *files, args.output, args.multiline).show(1000)


def _cmd_route(spark: SparkSession, args: Namespace) -> None:
    """Publish the new lines of a log on three topics."""
    log = _LOG_READERS[args.format](spark, args.log, args.output)
    route_log(
        log,
        _create_broker(spark, args.broker),
        args.output,
        Topics(*args.topics),
        args.interval,
    )


def _cmd_consume(spark: SparkSession, args: Namespace) -> None:
    """Follow one topic and write its report."""
    broker = _create_broker(spark, args.broker)
    report_on_topic(
        REPORTS[args.report], broker, args.topic, args.output, args.interval
    )


def _cmd_reports(spark: SparkSession, args: Namespace) -> None:
    """Take a log through the topics to all three reports."""
    log = _LOG_READERS[args.format](spark, args.log, args.output)
    broker = _create_broker(spark, args.broker) if args.broker else None
    log_to_reports(log, args.output, Topics(*args.topics), broker, args.interval)


def _cmd_show(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of a stored table or report."""
    spark.conf.set("spark.sql.binaryOutputStyle", "UTF-8")
    read_output(spark, args.path).show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="podium", description="Scores and leaderboards on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional:
            subparser.add_argument(argument, **argument_options.get(argument, {}))
        return subparser

    broker_help = f"a folder for the topics, or {_KAFKA_PREFIX}host:port"
    argument_options = {
        "name": {"choices": catalog(), "metavar": "name", "help": "see `podium list`"},
        "report": {"choices": REPORTS},
        "year": {"type": int},
        "broker": {"help": broker_help},
        "output": {"help": "a folder; use the same one again to resume or replace"},
    }
    query = add_command("query", _cmd_query, "name", "data_dir")
    sql = add_command("sql", _cmd_sql, "data_dir", "statement")
    rankings = add_command(
        "medal-rankings", _cmd_medal_rankings, *GAMES_TABLES, "output"
    )
    load_athletes = add_command(
        "load-athletes", _cmd_load_athletes, "year", "file", "output"
    )
    load_csv = add_command("load-csv", _cmd_load_csv, *GAMES_TABLES, "output")
    route = add_command("route", _cmd_route, "log", "broker", "output")
    consume = add_command(
        "consume", _cmd_consume, "report", "broker", "topic", "output"
    )
    reports = add_command("reports", _cmd_reports, "log", "output")
    show = add_command("show", _cmd_show, "path")

    for subparser in (query, sql):
        subparser.add_argument("--output", help="store the result in this folder")
    for subparser in (rankings, load_athletes, load_csv):
        subparser.add_argument(
            "--multiline", action="store_true", help="allow quoted line breaks"
        )
    for subparser in (route, reports):
        subparser.add_argument("--format", choices=_LOG_READERS, default="text")
        subparser.add_argument(
            "--topics", nargs=3, default=TOPICS, metavar=Topics._fields
        )
    for subparser in (route, consume, reports):
        subparser.add_argument(
            "--interval", help='keep running, with a batch every "30 seconds", say'
        )
    reports.add_argument("--broker", help=broker_help)
    show.add_argument("--rows", type=int, default=_MAX_ROWS_SHOWN)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("podium").setLevel(logging.INFO)
    args.run(
        SparkSession.getActiveSession() or build_session(f"podium {args.command}"), args
    )
