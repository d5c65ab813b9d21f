"""Synthetic training data for the secret scanner, for use until reviewed findings are available.

Every value is generated from a hash. None is, or ever was, a working credential.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    lit,
    pmod,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from podium.llm.secret_scan import DICTIONARY, SECRET_PREFIXES

_HEX = "0123456789abcdef"
_UPPER = string.ascii_uppercase + string.digits
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"
_TITLE_CASE_WORDS = [word.title() for word in DICTIONARY]
_UPPER_CASE_WORDS = [word.upper() for word in DICTIONARY]
_SYLLABLES = [consonant + vowel for consonant in "bdfghklmnprstvz" for vowel in "aeiou"]
_NUMERIC_SUFFIXES = ["1", "7", "42", "99!", "123", "2019", "2024!", "#1"]

# Text that precedes or follows a value, and the file paths it appears in.
_ASSIGNMENT_CONTEXTS = (
    'token = "|password=|API_KEY=|"secret": "|passwd: |Authorization: Bearer |'
    "aws_secret_access_key = |the key is |postgres://app:|client_secret='"
).split("|")
_CHECKSUM_CONTEXTS = (
    'commit |sha256: |"integrity": "|md5=|request_id = "|;base64,|ETag: '.split("|")
)
_PROSE_CONTEXTS = (
    '|as we saw in |and then\n|it was. |for the, |see (|called "|name = '.split("|")
)
_TRAILING_CONTEXTS = [
    "",
    '"\n',
    "\n",
    " and so on",
    ". Then",
    "', next",
    "@db.example.com",
]
_CODE_TRAILING_CONTEXTS = [*_TRAILING_CONTEXTS, "(x)", " = 1", ".txt", "/index"]
_TEST_PATHS = [
    "tests/test_login.py",
    "docs/setup.md",
    "examples/client.js",
    "README.md",
]
_OTHER_PATHS = [
    "",
    "crawl",
    "src/main.py",
    ".env",
    "config/settings.yml",
    "deploy/run.sh",
]


class _FindingTemplate(NamedTuple):
    """Template for a value (prefix, `least` to `most` symbols, suffix) and its context."""

    is_secret: bool
    before: Sequence[str]
    symbols: Sequence[str]
    least: int
    most: int
    prefix: Sequence[str] = ("",)
    separator: Sequence[str] = ("",)
    suffix: Sequence[str] = ("",)
    after: Sequence[str] = _TRAILING_CONTEXTS
    path: Sequence[str] = _TEST_PATHS + _OTHER_PATHS


_FINDING_TEMPLATES = [
    # Credentials in a provider's format are secrets in any context.
    _FindingTemplate(
        True,
        _ASSIGNMENT_CONTEXTS + _PROSE_CONTEXTS + _CHECKSUM_CONTEXTS,
        _BASE62,
        20,
        90,
        SECRET_PREFIXES,
    ),
    _FindingTemplate(True, _PROSE_CONTEXTS, _UPPER, 16, 16, ["AKIA", "ASIA"]),
    _FindingTemplate(
        True,
        _PROSE_CONTEXTS + _CHECKSUM_CONTEXTS,
        string.ascii_uppercase + "27",
        16,
        16,
        ["AKIA", "ASIA"],
    ),
    _FindingTemplate(
        True, _PROSE_CONTEXTS, _HEX + string.digits + "-", 24, 50, SECRET_PREFIXES
    ),
    _FindingTemplate(
        True,
        _PROSE_CONTEXTS,
        _BASE64 + "\n",
        40,
        300,
        ["-----BEGIN RSA PRIVATE KEY-----\n"],
    ),
    # Other random strings are secrets only when the context indicates a credential.
    _FindingTemplate(True, _ASSIGNMENT_CONTEXTS, _HEX, 10, 24),
    _FindingTemplate(True, _ASSIGNMENT_CONTEXTS, _HEX, 24, 64),
    _FindingTemplate(True, _ASSIGNMENT_CONTEXTS, _HEX + 2 * string.digits, 10, 24),
    _FindingTemplate(True, _ASSIGNMENT_CONTEXTS, _UPPER, 12, 40),
    _FindingTemplate(True, _ASSIGNMENT_CONTEXTS, _BASE64, 12, 64),
    _FindingTemplate(True, _ASSIGNMENT_CONTEXTS, _BASE62 + "!#$%&*_-", 8, 24),
    _FindingTemplate(False, _CHECKSUM_CONTEXTS + _PROSE_CONTEXTS, _HEX, 16, 64),
    _FindingTemplate(False, _CHECKSUM_CONTEXTS + _PROSE_CONTEXTS, _HEX + "--", 36, 36),
    _FindingTemplate(False, _CHECKSUM_CONTEXTS + _PROSE_CONTEXTS, _UPPER, 16, 30),
    _FindingTemplate(
        False, _CHECKSUM_CONTEXTS, _BASE64, 20, 120, suffix=["", "=", "=="]
    ),
    _FindingTemplate(
        False, _CHECKSUM_CONTEXTS + _PROSE_CONTEXTS, string.digits, 16, 24
    ),
    _FindingTemplate(False, _PROSE_CONTEXTS, string.digits + "-", 16, 24),
    # Human-chosen passwords are secrets, except in tests and documentation.
    _FindingTemplate(
        True,
        _ASSIGNMENT_CONTEXTS,
        _SYLLABLES,
        3,
        6,
        suffix=_NUMERIC_SUFFIXES,
        path=_OTHER_PATHS,
    ),
    _FindingTemplate(
        False,
        _ASSIGNMENT_CONTEXTS,
        _SYLLABLES,
        3,
        4,
        suffix=["1", "123"],
        path=_TEST_PATHS,
    ),
    # Placeholders, references, identifiers, paths and long words.
    _FindingTemplate(
        False, _ASSIGNMENT_CONTEXTS, DICTIONARY, 2, 4, separator=["", "_", "-", "."]
    ),
    _FindingTemplate(
        False,
        _ASSIGNMENT_CONTEXTS,
        _UPPER_CASE_WORDS,
        1,
        3,
        ["${", "<", "["],
        ["_"],
        ["}", ">", "]"],
    ),
    _FindingTemplate(
        False,
        _ASSIGNMENT_CONTEXTS,
        _SYLLABLES,
        3,
        6,
        ["", "self.", "os."],
        suffix=["()", "[", "("],
    ),
    _FindingTemplate(
        False,
        _ASSIGNMENT_CONTEXTS + _PROSE_CONTEXTS,
        ["xxxx", "XXXX"],
        2,
        10,
        ["", "", "sk-", "ghp_", "AKIA"],
    ),
    _FindingTemplate(False, _ASSIGNMENT_CONTEXTS, "*", 6, 20),
    _FindingTemplate(
        False,
        _ASSIGNMENT_CONTEXTS + _PROSE_CONTEXTS,
        _UPPER_CASE_WORDS,
        3,
        5,
        separator=["_"],
        after=_CODE_TRAILING_CONTEXTS,
    ),
    _FindingTemplate(
        False,
        _ASSIGNMENT_CONTEXTS + _PROSE_CONTEXTS,
        _TITLE_CASE_WORDS,
        3,
        6,
        suffix=["", "2", "64"],
        after=_CODE_TRAILING_CONTEXTS,
    ),
    _FindingTemplate(
        False,
        _PROSE_CONTEXTS,
        DICTIONARY + _NUMERIC_SUFFIXES,
        4,
        8,
        separator=["/", "-"],
        after=_CODE_TRAILING_CONTEXTS,
    ),
    _FindingTemplate(
        False, _PROSE_CONTEXTS, [syllable.upper() for syllable in _SYLLABLES], 8, 14
    ),
]


def generate_synthetic_findings(
    spark: SparkSession, rows_per_template: int = 150
) -> DataFrame:
    """Generate labelled secrets and hard negatives in the schema `fit_secret_forest` expects."""

    def get_array_field(field: str) -> Column:
        choices = "\1".join(
            "\0".join(getattr(template, field)) for template in _FINDING_TEMPLATES
        )
        return split(split(lit(choices), "\1")[col("shape")], "\0")

    def get_scalar_field(field: str) -> Column:
        return lit([getattr(template, field) for template in _FINDING_TEMPLATES])[
            col("shape")
        ]

    def sample_int(upper_bound: Column, *salts: Column) -> Column:
        return pmod(xxhash64("id", *salts), upper_bound).cast("int")

    def sample_element(field: str, *salts: Column) -> Column:
        return col(field)[sample_int(size(field), lit(field), *salts)]

    scalar_fields = ("is_secret", "least", "most")
    templates = (
        spark.range(rows_per_template * len(_FINDING_TEMPLATES), numPartitions=1)
        .withColumn("shape", (col("id") % len(_FINDING_TEMPLATES)).cast("int"))
        .withColumns(
            {
                f: get_scalar_field(f) if f in scalar_fields else get_array_field(f)
                for f in _FindingTemplate._fields
            }
        )
    )
    length = col("least") + sample_int(col("most") - col("least") + 1)
    symbols = transform(
        sequence(lit(1), length), lambda i: sample_element("symbols", i)
    )
    body = call_function("array_join", symbols, sample_element("separator"))
    return templates.select(
        concat(sample_element("prefix"), body, sample_element("suffix")).alias("value"),
        *(sample_element(field).alias(field) for field in ("before", "after", "path")),
        "is_secret",
    )
