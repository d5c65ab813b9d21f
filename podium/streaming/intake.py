"""Ingest records from a partitioned, at-least-once broker into a deduplicated, persisted feed.

Messages are append-only. Each topic's end position is stored in a separate small table, so a
late-arriving EOF marker corrects the feed without rewriting it.

    <output>/topics      deduplicated messages, as file-based topics that consumers can subscribe to
    <output>/deliveries  the topic and `seq` of every record
    <output>/ends        the lowest EOF marker `seq` per topic
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from podium.coding.events import is_eof_message
from podium.operators.joins import skew_join
from podium.sources.brokers import FolderBroker, checked_order, from_kafka_records
from podium.sources.stored import StoredTable
from podium.streaming.runner import upsert_streaming_aggregate

_MESSAGE_KEYS = ["topic", "seq"]


def open_feed_broker(spark: SparkSession, output: str) -> FolderBroker:
    """Open the stored feed as a broker. Consumers must stop at the EOF marker themselves."""
    return FolderBroker(spark, f"{output}/topics")


def read_feed(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored messages before each topic's EOF marker, with their `deliveries` counts."""
    topic_ends_df = StoredTable(spark, f"{output}/ends").read().select("topic", "end")
    messages_df = skew_join(
        open_feed_broker(spark, output).read(), topic_ends_df, ["topic"], "left"
    )
    deliveries_df = spark.read.schema("topic string, seq bigint").parquet(
        f"{output}/deliveries"
    )
    duplicate_counts_df = (
        deliveries_df.groupBy(_MESSAGE_KEYS).count().filter("count > 1")
    )
    return (
        messages_df.filter("end IS NULL OR seq < end")
        .join(duplicate_counts_df, _MESSAGE_KEYS, "left")
        .selectExpr(
            *_MESSAGE_KEYS, "sent_at", "payload", "coalesce(count, 1) AS deliveries"
        )
    )


def ingest_records(
    records_df: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Store a stream of records in the Kafka source schema as a feed, and return the feed.

    Records are deduplicated by topic and `seq` across batches and restarts. The job fails if a
    topic has records without a `seq` header in more than one partition.
    """
    spark = records_df.sparkSession
    deliveries_df = from_kafka_records(records_df)
    eof_seq = F.min(when(is_eof_message(col("payload")), col("seq")))
    topic_ends_df = deliveries_df.groupBy("topic").agg(
        when(checked_order(), eof_seq).alias("end")
    )
    deliveries_writer = deliveries_df.select(_MESSAGE_KEYS).writeStream.format(
        "parquet"
    )
    writers = {
        "topics": open_feed_broker(spark, output).publisher(
            deliveries_df.dropDuplicates(_MESSAGE_KEYS)
        ),
        "deliveries": deliveries_writer.option("path", f"{output}/deliveries"),
    }
    upsert_streaming_aggregate(
        topic_ends_df, ["topic"], output, "ends", interval, beside=writers
    )
    return read_feed(spark, output)
