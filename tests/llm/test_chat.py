"""Tests for chat formatting and lossless round-trip parsing. All conversations are synthetic."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from podium.llm.chat import (
    Template,
    format_conversations,
    parse_messages,
    extract_loss_texts,
)
from tests.helpers import physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, table

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def test_merges_consecutive_same_role_messages_and_limits_loss_to_assistant(spark):
    rows = [
        (1, 3, "assistant", "🏅 </turn>"),
        (1, 0, "user", "Hi"),
        (1, 4, "assistant", None),
        (1, 2, "user", "Hello?"),
    ]
    formatted_df = format_conversations(table(spark, rows, MESSAGES_SCHEMA))
    [result] = formatted_df.collect()
    assert result.text == (
        "<turn>user<say>Hi<say>Hello?</turn>\n<turn>assistant<say>🏅 <\\/turn><say></turn>\n"
    )
    assert [result.text[start:end] for start, end in result.loss_spans] == [
        "🏅 <\\/turn>",
        "",
    ]
    assert (result.part, result.whole) == (0, True)
    assert not re.search("Python|Arrow", physical_plan(formatted_df))


@pytest.mark.parametrize(
    "template", [Template(), Template("<|start|>", "<|text|>", "<|end.|>")]
)
def test_messages_round_trip_regardless_of_conversation_length(
    spark, as_if_large, template
):
    rng = random.Random(3)
    markers = [template.opening, template.message, template.closing]
    fragments = [
        *markers,
        *(marker[1:] for marker in markers),
        "<",
        "\\",
        "<\\",
        "\n",
        "$1",
        "é",
    ]
    roles = ["user", "assistant", "assistant", None, f"odd{template.message}\n"]
    rows = [
        (
            rng.choice([1, 1, 1, 1, None, *range(2, 12)]),
            rng.choice([None, *range(-2, 6)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 5))),
        )
        for _ in range(250)
    ]
    rows += [(1, 0, "assistant", "again")] * 90 + [
        (20, 0, "user", text) for text in EDGE_CASE_TEXTS
    ]
    formatted_df = format_conversations(
        table(spark, rows, MESSAGES_SCHEMA), template, max_messages=40
    )
    text_col = col("text")
    parts_df = formatted_df.select(
        "conv_id",
        "whole",
        parse_messages(text_col, template),
        extract_loss_texts(text_col, col("loss_spans"), template),
    ).orderBy("part")

    actual = defaultdict(list)
    expected = defaultdict(list)
    for conv_id, is_whole, messages, loss_texts in parts_df.collect():
        assert len(messages) <= 40 and is_whole == (conv_id != 1)
        assert loss_texts == [
            content for role, content in messages if role == "assistant"
        ]
        actual[conv_id] += map(tuple, messages)
    normalized_rows = [
        (c, turn is None, turn or 0, role or "", content or "")
        for c, turn, role, content in rows
    ]
    for row in sorted(normalized_rows, key=lambda row: row[1:]):
        expected[row[0]].append(row[3:])
    assert actual == expected


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(table(spark, [], MESSAGES_SCHEMA)).collect() == []


@pytest.mark.parametrize("markers", [("<a>", "<a>", "<b>"), ("###", "<a>", "<b>")])
def test_rejects_unparseable_template(markers):
    with pytest.raises(ValueError):
        Template(*markers)
