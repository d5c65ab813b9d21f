"""Date and time expressions on `timestamp_ntz` values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, hour, lit, minute, trunc, unix_date


def timestamp_ntz_literal(value: datetime | str) -> Column:
    """Build a `timestamp_ntz` literal; `lit` would interpret a datetime in the system time zone."""
    return lit(str(value)).cast("timestamp_ntz")


def calendar_date(timestamp_col: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return col(timestamp_col).cast("date")


def week_start(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the Monday of its week."""
    return trunc(calendar_date(timestamp_col), "week")


def time_bucket_index(timestamp_col: str, minutes: int) -> Column:
    """Return the index of the `minutes`-long bucket containing the timestamp, from the epoch."""
    epoch_days = unix_date(calendar_date(timestamp_col)).cast("bigint")
    return floor(
        ((epoch_days * 24 + hour(timestamp_col)) * 60 + minute(timestamp_col)) / minutes
    )
