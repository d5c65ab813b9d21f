"""Synthetic texts and DataFrame builders for the LLM tests."""

import os
import random
from collections.abc import Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR does not name the vocabulary folder",
)

# Input column names that could collide with names the operators use internally.
CONFLICTING_COLUMNS = """_work0 key row part position origin count label lot member leader fingerprint bucket
    message conversation repeated x a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "one",
    "It's   Zoë's: they've 12,345.67 €…\n\n  (really!)  ",
    "a\u00a0b \u2003c \u3000 d\x1ce \x1f f\x85 g \u200bh \ufeff",
    "Привет, мир! 你好， 世界。 مرحبا ٣ ½ 🏅🏅 e\u0301 \x00\x7f",
    "new letters a\ua7ce! \U00010940x \U000323b0中",
    "<|endoftext|> a <|endoftext|><|endoftext|>  <|endoftext",
    "a" * 20_001,
    "ab " * 30_000 + " " * 3_000 + "=-" * 2_500,
]


def prose(seed: int, words: int = 80) -> str:
    """Generate deterministic, punctuated text from random pseudo-words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa ti vo the and er in".split()
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
    suffixes = ["", "", "", "", "", ",", "."]
    return " ".join(word + rng.choice(suffixes) for word in random_words).capitalize()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from `rows` and append every column in `CONFLICTING_COLUMNS`."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def assert_extra_columns_preserved(df: DataFrame) -> None:
    distinct_rows = (
        df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).distinct().collect()
    )
    assert [set(row) for row in distinct_rows] == [{"mine"}]


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by `doc_id`."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda r: r[0])
    ]
