"""Parse log lines into records, messages and typed events.

A *record* is a row with `tokens` and `tag` columns. All steps support both batch and streaming
DataFrames, except the EOF marker lookup, which is batch only.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    explode,
    explode_outer,
    get,
    lit,
    when,
)

from podium.concurrency import run_concurrently
from podium.functions import records
from podium.sources.brokers import TOPICS, Topics
from podium.sources.stored import StoredTable


def _with_tokens(df: DataFrame, tokens: Column) -> DataFrame:
    # Spark inlines a projected expression into every filter on it, which would parse each row
    # repeatedly. A generator acts as an optimization barrier.
    parsed = df.withColumn("tokens", explode_outer(array(tokens)))
    return parsed.withColumn("tag", get("tokens", 0))


def tokenize_log(log: DataFrame) -> DataFrame:
    """Tokenize each `line` into a record."""
    return _with_tokens(log, records.tokenize("line"))


def _filter_by_tag(log: DataFrame, tag: str) -> DataFrame:
    """Return the records with this tag, tokenizing only the lines that contain it."""
    return tokenize_log(log.filter(col("line").contains(tag))).filter(col("tag") == tag)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each `payload` into a record, with null tokens if it is malformed."""
    return _with_tokens(messages, records.decode(col("payload")))


def summarize_tokens(df: DataFrame) -> DataFrame:
    """Replace `tokens` with `n_tokens` and a human-readable `record_text`."""
    summary_cols = {
        "n_tokens": array_size("tokens"),
        "record_text": array_join("tokens", " "),
    }
    return df.withColumns(summary_cols).drop("tokens")


def route_to_topics(log: DataFrame, topics: Topics = TOPICS) -> DataFrame:
    """Emit one message per line and destination topic, routing by tag without validation."""
    encoded = tokenize_log(log).withColumn("payload", records.encode("tokens"))
    return encoded.select(
        "seq", explode(topics.for_tag(col("tag"))).alias("topic"), "payload"
    )


def delivery_state(topics: Topics = TOPICS) -> Column:
    """Classify a message as `unreadable`, `eof`, `unknown_tag`, `short`, `ok` or `wrong_topic`."""
    tag = col("tag")
    return coalesce(
        when(records.is_end_marker(), "eof").when(
            ~tag.isin(*records.KINDS), "unknown_tag"
        ),
        records.structure_error(),
        when(array_contains(topics.for_tag(tag), col("topic")), "ok"),
        lit("wrong_topic"),
    )


def find_log_end_seq(log: DataFrame) -> int | None:
    """Return the `seq` of the log's first EOF marker, or None if there is none."""
    return _filter_by_tag(log, records.END_MARKER).agg(F.min("seq")).first()[0]


def is_eof_message(payload: Column) -> Column:
    """Check for an EOF marker, decoding only payloads that may contain it, literal or escaped."""
    text = payload.cast("string")
    is_candidate = text.contains(records.END_MARKER) | text.contains(r"\u004")
    return when(is_candidate, get(records.decode(payload), 0)).eqNullSafe(
        records.END_MARKER
    )


def find_topic_end_seq(messages: DataFrame) -> int | None:
    """Return the `seq` of the first EOF message, or None if there is none."""
    return messages.filter(is_eof_message(col("payload"))).agg(F.min("seq")).first()[0]


def is_after_eof(eof_seq: int | None) -> Column:
    """Check whether a row follows the EOF marker; always false if `eof_seq` is None."""
    return lit(False) if eof_seq is None else col("seq") > eof_seq


def truncate_at_eof(log: DataFrame) -> DataFrame:
    """Return the lines before the first EOF marker, or all lines if there is none."""
    eof_seq = find_log_end_seq(log)
    return log if eof_seq is None else log.filter(col("seq") < eof_seq)


def with_fields(df: DataFrame) -> DataFrame:
    """Add the fields of all three record kinds as columns, null where a field does not apply."""
    return df.withColumns({name: records.field(name) for name in records.FIELDS})


def parse_events(log: DataFrame, kind: str) -> DataFrame:
    """Parse the log's complete records of one kind into a typed DataFrame."""
    layout = records.RECORD_LAYOUTS[kind]
    return (
        _filter_by_tag(log, kind)
        .filter(array_size("tokens") > len(layout))
        .select("seq", *(records.field(name).alias(name) for name in layout))
    )


def write_log_events(log: DataFrame, output: str) -> DataFrame:
    """Write the log up to its EOF marker as one typed table per kind, and return their union.

    The tables are `<output>/problem`, `competition` and `solution`. Incomplete records go to
    `<output>/incomplete` with a reason.
    """
    spark = log.sparkSession
    lines = truncate_at_eof(log)
    validated = tokenize_log(lines).select(
        "seq", records.structure_error().alias("reason"), "line"
    )
    tables = {kind: parse_events(lines, kind) for kind in records.KINDS}
    tables["incomplete"] = validated.filter("reason IS NOT NULL")

    def write_table(name: str) -> DataFrame:
        return StoredTable(spark, f"{output}/{name}").replace(tables[name])

    stored = zip(records.KINDS, run_concurrently(spark, write_table, tables))
    all_events = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (table.withColumn("kind", lit(kind)) for kind, table in stored),
    )
    return all_events.select("seq", "kind", *records.FIELDS)


def find_invalid_lines(log: DataFrame) -> DataFrame:
    """Return the lines excluded from at least one report, each with its first validation error."""
    reason = (
        when(is_after_eof(find_log_end_seq(log)), "after_eof")
        .when(records.is_end_marker(), None)
        .otherwise(coalesce(records.structure_error(), records.numeric_field_error()))
    )
    return (
        with_fields(tokenize_log(log))
        .select(
            "seq",
            reason.alias("reason"),
            array_size("tokens").alias("n_tokens"),
            "line",
        )
        .filter("reason IS NOT NULL")
    )


def quarantine_invalid_lines(log: DataFrame, output: str) -> DataFrame:
    """Write the invalid lines, partitioned by reason, and return them."""
    invalid_lines = find_invalid_lines(log)
    stored = StoredTable(log.sparkSession, output).replace(
        invalid_lines, partition_by=["reason"]
    )
    return stored.select(*invalid_lines.columns)
