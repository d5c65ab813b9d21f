"""Explicit schemas for the input tables, which avoid a schema inference pass over the files."""

from collections.abc import Sequence

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from podium.functions.records import (
    COMPETITION,
    FIELDS,
    RECORD_LAYOUTS,
    NUMERIC_FIELDS,
    PROBLEM,
    SOLUTION,
)
from podium.rules import YEARS


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_archive_schema(field_names: Sequence[str]) -> StructType:
    fields = {
        name: LongType() if name in NUMERIC_FIELDS else StringType()
        for name in field_names
    }
    return _schema(seq=LongType(), sent_at=TimestampNTZType(), **fields)


ATHLETES = _schema(
    id=StringType(),
    name=StringType(),
    dob=DateType(),
    height_m=DoubleType(),
    weight_kg=IntegerType(),
    sport=StringType(),
    country=StringType(),
    num_followers=IntegerType(),
    num_articles=IntegerType(),
    personal_best=DoubleType(),
    event=StringType(),
    coach_id=StringType(),
)
COACHES = _schema(
    id=StringType(),
    name=StringType(),
    age=IntegerType(),
    years_of_experience=IntegerType(),
    sport=StringType(),
    country=StringType(),
    contract_id=StringType(),
    certification_committee=StringType(),
)
MEDALS = _schema(
    id=StringType(),
    sport=StringType(),
    event=StringType(),
    year=IntegerType(),
    country=StringType(),
    medal=StringType(),
)
LOG = _schema(seq=LongType(), line=StringType())
MESSAGES = _schema(
    seq=LongType(), topic=StringType(), sent_at=TimestampNTZType(), payload=BinaryType()
)
REVIEWS = _schema(
    review_id=LongType(),
    decided_at=TimestampNTZType(),
    user_id=StringType(),
    outcome=StringType(),
)

ATHLETE_TABLES = {year: f"athletes_{year}" for year in YEARS}
GAMES_TABLES = (*ATHLETE_TABLES.values(), "coaches", "medals")
SEASON_TABLES = ("season_events", "account_reviews")

_SCHEMAS_BY_NAME = {
    "coaches": COACHES,
    "medals": MEDALS,
    "platform_log": LOG,
    "topic_messages": MESSAGES,
    "practice_submissions": _build_archive_schema(RECORD_LAYOUTS[PROBLEM]),
    "contest_submissions": _build_archive_schema(RECORD_LAYOUTS[COMPETITION]),
    "solution_posts": _build_archive_schema(RECORD_LAYOUTS[SOLUTION]),
    "season_events": _build_archive_schema(["kind", *FIELDS]),
    "account_reviews": REVIEWS,
}


def get_schema(table_name: str) -> StructType:
    """Return the schema of the given table. `athletes_<year>` is accepted for any year."""
    return (
        ATHLETES if table_name.startswith("athletes_") else _SCHEMAS_BY_NAME[table_name]
    )
