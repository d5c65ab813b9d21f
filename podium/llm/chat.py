"""Format conversations for training, with a loss mask, using only native Spark expressions.

    <turn>user<say>Hello<say>Anyone there?</turn>
    <turn>assistant<say>Yes.</turn>

Consecutive messages with the same role share a turn. The format is lossless: `parse_messages`
recovers every message.
"""

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    isnull,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from podium.llm.columns import let, prefix_sums, text_or_empty
from podium.operators.joins import skew_join
from podium.operators.ranking import number_rows
from podium.sources.scratch import materialize_and_measure


@dataclass(frozen=True)
class Template:
    """The control strings that mark the start of a turn, each message and the end of the turn."""

    opening: str = "<turn>"
    message: str = "<say>"
    closing: str = "</turn>"

    def __post_init__(self):
        markers = set(astuple(self))
        if len(markers) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in markers
        ):
            raise ValueError(
                "control strings must be three different names in angle brackets"
            )

    def _tails(self) -> str:
        return "|".join(re.escape(marker[1:]) for marker in astuple(self))

    def escape(self, text: Column) -> Column:
        """Insert a backslash after the `<` of each control string, even if already escaped."""
        return regexp_replace(text, rf"<(?=\\*+(?:{self._tails()}))", r"<\\")

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        return regexp_replace(text, rf"<\\(?=\\*+(?:{self._tails()}))", "<")


def _group_into_turns(messages: Column) -> Column:
    """Group ordered messages into turns, each with a `role` and its consecutive `texts`."""

    def append_message(turns: Column, message: Column) -> Column:
        last_turn = try_element_at(turns, lit(-1))
        is_same_role = last_turn["role"] == message["role"]
        previous_turns = when(
            is_same_role, F.slice(turns, 1, size(turns) - 1)
        ).otherwise(turns)
        merged_texts = when(
            is_same_role, array_append(last_turn["texts"], message["text"])
        )
        texts = merged_texts.otherwise(array(message["text"])).alias("texts")
        return concat(
            previous_turns, array(struct(message["role"].alias("role"), texts))
        )

    empty_turns = array().cast("array<struct<role: string, texts: array<string>>>")
    return aggregate(messages, empty_turns, append_message)


def _pieces(turns: Column, template: Template, trained_role: str) -> Column:
    """Render turns as ordered segments, each with its `text` and a `trained` loss mask flag."""

    def make_segment(text: Column, is_trained: Column = lit(False)) -> Column:
        return struct(text.alias("text"), is_trained.alias("trained"))

    def render_turn(turn: Column) -> Column:
        def render_message(text: Column) -> Column:
            content = make_segment(template.escape(text), turn["role"] == trained_role)
            return array(make_segment(lit(template.message)), content)

        return concat(
            array(
                make_segment(lit(template.opening)),
                make_segment(template.escape(turn["role"])),
            ),
            flatten(transform(turn["texts"], render_message)),
            array(make_segment(lit(template.closing + "\n"))),
        )

    return flatten(transform(turns, render_turn))


def _loss_spans(segments: Column) -> Column:
    def make_span(segment: Column, end: Column) -> Column:
        start = (end - length(segment["text"])).alias("start")
        return when(segment["trained"], struct(start, end.alias("end")))

    end_offsets = prefix_sums(
        transform(segments, lambda segment: length(segment["text"]))
    )
    return array_compact(zip_with(segments, end_offsets, make_span))


def format_conversations(
    messages: DataFrame,
    template: Template = Template(),
    trained_role: str = "assistant",
    max_messages: int = 1_000,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as training texts.

    Returns `conv_id`, `part`, `whole`, `text` and `loss_spans`: the 0-based `start` and `end` code
    point offsets of each message from `trained_role`. Each conversation produces one row with
    `whole` set, unless it exceeds `max_messages`. Longer conversations are split into parts of up
    to that many messages, numbered from 0, so that no task has to hold one in full.

    Messages are ordered by turn (nulls last), then by role and text. Null roles and texts become
    empty strings, duplicate rows are kept, and rows with a null `conv_id` form one conversation.
    """
    keyed_messages = messages.select(
        struct("conv_id").alias("conversation"),
        struct(
            isnull("turn").alias("unnumbered"),
            "turn",
            text_or_empty("role").alias("role"),
            text_or_empty("text").alias("text"),
        ).alias("message"),
    )

    def render(parts: DataFrame, whole: bool) -> DataFrame:
        sorted_messages = sort_array(collect_list("message")).alias("messages")
        segments = _pieces(_group_into_turns(col("messages")), template, trained_role)
        grouped = parts.groupBy("conversation", "part").agg(sorted_messages)
        return grouped.withColumn("pieces", segments).select(
            "conversation.conv_id",
            "part",
            lit(whole).alias("whole"),
            array_join("pieces.text", "").alias("text"),
            _loss_spans(col("pieces")).alias("loss_spans"),
        )

    key = ["conversation"]
    first_part = lit(0).cast("long")
    oversized_keys = (
        keyed_messages.groupBy(key)
        .count()
        .filter(col("count") > max_messages)
        .select(key)
    )
    oversized_keys, num_oversized = materialize_and_measure(oversized_keys, count("*"))
    if not num_oversized:
        return render(keyed_messages.withColumn("part", first_part), whole=True)
    single_part = skew_join(
        keyed_messages, oversized_keys, key, "left_anti"
    ).withColumn("part", first_part)
    multi_part = skew_join(keyed_messages, oversized_keys, key, "left_semi").withColumn(
        "origin", spark_partition_id()
    )
    multi_part = number_rows(multi_part, key, ["message", "origin"])
    multi_part = multi_part.withColumn(
        "part", expr(f"(position - 1) div {max_messages}")
    )
    return render(single_part, whole=True).union(render(multi_part, whole=False))


def parse_messages(text: Column, template: Template = Template()) -> Column:
    """Parse formatted text into ordered messages, each with its original `role` and `text`."""

    def parse_turn(fields: Column) -> Column:
        role = template.unescape(substr(fields[0], lit(len(template.opening) + 1)))
        return transform(
            F.slice(fields, 2, size(fields)),
            lambda content: struct(
                role.alias("role"), template.unescape(content).alias("text")
            ),
        )

    turns = split(text, re.escape(template.closing) + "\n")
    fields = transform(turns, lambda turn: split(turn, re.escape(template.message)))
    return flatten(transform(fields, parse_turn))


def extract_loss_texts(
    text: Column, loss_spans: Column, template: Template = Template()
) -> Column:
    """Extract the original, unescaped text of each loss span, in order."""

    def extract_spans(formatted: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: template.unescape(
                substring(formatted, span["start"] + 1, span["end"] - span["start"])
            ),
        )

    return let(text, extract_spans)
