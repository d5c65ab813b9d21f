"""Tests for tokenization, integer parsing and message serialization, using synthetic inputs."""

import json
import random

from pyspark.sql.functions import col

from podium.functions import records
from podium.functions.text import WHITESPACE, to_integer
from tests.made_up import ARABIC_SEVEN, ASTRAL, NO_BREAK_SPACE


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def test_tokenize_strips_lines_and_splits_on_single_spaces(spark):
    expected = {
        "": [""],
        WHITESPACE: [""],
        f"{WHITESPACE}a b{WHITESPACE}": ["a", "b"],
        "a  b": ["a", "", "b"],
        f"a\tb{NO_BREAK_SPACE}c": [f"a\tb{NO_BREAK_SPACE}c"],
    }
    assert apply_column_function(spark, records.tokenize, expected) == list(
        expected.values()
    )


def test_to_integer_accepts_only_signed_64_bit_ascii_integers(spark):
    valid = ["7", "+7", "-0", "0" * 30 + "7", str(2**63 - 1), str(-(2**63))]
    invalid = [
        "",
        "-",
        "7.0",
        "1e3",
        "1_0",
        " 7",
        "7\n",
        "7L",
        ARABIC_SEVEN,
        str(2**63),
        None,
    ]
    assert apply_column_function(spark, to_integer, valid + invalid) == [
        *map(int, valid),
        *[None] * len(invalid),
    ]


def test_messages_round_trip_arbitrary_tokens(spark):
    tokens = [[""], ["7", 'a"b\\', "\x00\x1f\t\n", f"ñ{ASTRAL}"]]
    tokens += [['\\"' * 200_000], ["x"] * 100_000]
    payloads = apply_column_function(spark, records.encode, tokens, "array<string>")
    assert [json.loads(payload) for payload in payloads] == tokens
    external_payloads = [json.dumps(record, indent=1).encode() for record in tokens]
    assert (
        apply_column_function(
            spark, records.decode, payloads + external_payloads, "binary"
        )
        == tokens * 2
    )


def test_decode_returns_null_for_invalid_payloads(spark):
    payloads = [
        None,
        b"",
        b"[]",
        b"{}",
        b'"a"',
        b'["a"',
        b'["a",]',
        b'["a", 1]',
        b'["a", null]',
    ]
    payloads += [b'[["a"]]', b"['a']", b'["a"] b', b'["\xff"]', b'["\\x"]', b'["a\tb"]']
    assert apply_column_function(spark, records.decode, payloads, "binary") == [
        None
    ] * len(payloads)


def test_decode_matches_json_parser_on_fuzzed_payloads(spark):
    rng = random.Random(0)
    fragments = ['"', '","', '", "', '", "', ",", ", ", " ", "]", "["]
    fragments += ["a", "ñ", "\\", "\\n", "\n", "\x7f"]
    payloads = [
        '["' + "".join(rng.choices(fragments, k=rng.randrange(7))) + '"]'
        for _ in range(5000)
    ]

    def parse(payload: str) -> list[str] | None:
        try:
            tokens = json.loads(payload)
        except ValueError:
            return None
        return tokens if all(isinstance(token, str) for token in tokens) else None

    payloads.append('["]')
    assert apply_column_function(spark, records.decode, payloads) == [
        parse(payload) for payload in payloads
    ]
