"""Jobs that process the platform's raw log and message topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from podium.coding import audits, events
from podium.coding.reports import (
    CompetitionReport,
    PracticeReport,
    Report,
    UserReport,
    backfill,
)
from podium.sources.brokers import TOPICS, FolderBroker
from podium.sources.scratch import new_output_path
from podium.sources.streams import prepare_table_feed, stream_table
from podium.sources.tables import read_table
from podium.streaming import consumers, router


def _read_log_stream(spark: SparkSession, data_dir: str, output: str) -> router.Log:
    return router.Log(stream_table(spark, data_dir, "platform_log", output))


def route_log_job(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Route the log stream to three topics and return their messages."""
    output = output or new_output_path(spark, "routing")
    broker = FolderBroker(spark, f"{output}/topics")
    router.route_log(_read_log_stream(spark, data_dir, output), broker, output)
    return router.topic_contents(broker)


def _report(
    spark: SparkSession, data_dir: str, report: Report, topic: str, output: str
) -> DataFrame:
    output = output or new_output_path(spark, f"{topic}-report")
    topic_filter = col("topic") == topic
    broker = FolderBroker(
        spark,
        *prepare_table_feed(spark, data_dir, "topic_messages", output, topic_filter),
    )
    return consumers.report_on_topic(report, broker, topic, output, look_ahead=True)


def practice_report_job(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Consume the practice topic and report the most used languages and hardest categories."""
    return _report(spark, data_dir, PracticeReport(), TOPICS.problems, output)


def competition_report_job(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Consume the contest topic and report each participant's points."""
    return _report(spark, data_dir, CompetitionReport(), TOPICS.competitions, output)


def user_report_job(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Consume the shared users topic and report the top contributors and user ratings."""
    return _report(spark, data_dir, UserReport(), TOPICS.users, output)


def log_to_reports_job(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Stream the log through the three topics and their consumers to build all three reports."""
    output = output or new_output_path(spark, "reports")
    return consumers.log_to_reports(_read_log_stream(spark, data_dir, output), output)


def backfill_reports(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Backfill all three reports from a complete log in batch mode, bypassing the topics."""
    log_df = read_table(spark, data_dir, "platform_log")
    return backfill(log_df, output or new_output_path(spark, "reports"))


def parse_log_events(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Parse the log up to its EOF marker and write the events to three typed tables."""
    log_df = read_table(spark, data_dir, "platform_log")
    return events.write_log_events(log_df, output or new_output_path(spark, "events"))


def quarantine_log_lines(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Quarantine log lines rejected by at least one report, with the rejection reason."""
    log_df = read_table(spark, data_dir, "platform_log")
    return events.quarantine_invalid_lines(
        log_df, output or new_output_path(spark, "quarantine")
    )


def decode_topic_messages(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Stream all topics into one decoded table, retaining invalid messages."""
    output = output or new_output_path(spark, "messages")
    return router.land_messages(
        stream_table(spark, data_dir, "topic_messages", output), output
    )


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submissions that are misrouted or whose dedicated and shared topic counts differ."""
    return audits.audit_topic_delivery(read_table(spark, data_dir, "topic_messages"))
