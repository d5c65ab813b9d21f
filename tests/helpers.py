"""Helpers for querying test data with DuckDB and comparing results regardless of row order."""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        conn.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return conn


def collect_rows(table: DataFrame) -> list[tuple]:
    return [tuple(row) for row in table.collect()]


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    with connect(data_dir) as conn:
        return conn.sql(query).fetchall()


def physical_plan(table: DataFrame) -> str:
    return table._jdf.queryExecution().executedPlan().toString()


def largest_share(df: DataFrame, group_col: Column | str) -> float:
    counts = [row["count"] for row in df.groupBy(group_col).count().collect()]
    return max(counts) / sum(counts)


def read_json_report(report_dir: str | Path) -> list[dict]:
    """Read the records from the latest completed version of a report without using Spark."""
    latest_dir = max(Path(report_dir).glob("*/_SUCCESS")).parent
    lines = b"".join(
        part.read_bytes() for part in sorted(latest_dir.glob("part-*"))
    ).splitlines()
    return [json.loads(line) for line in lines]


def _order(row: Sequence) -> list:
    def sort_key(value):
        if isinstance(value, (int, float)):
            return (1, math.inf if math.isnan(value) else round(value, 5))
        return (0, "") if value is None else (2, str(value))

    return [sort_key(value) for value in row]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert rows are equal as multisets, with a float tolerance because summation order varies."""
    actual, expected = (
        sorted(collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_order)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    with connect(data_dir) as conn:
        expected = conn.sql(query)
        assert (
            result_df.columns == expected.columns
        ), f"{result_df.columns} != {expected.columns}"
        assert_same_rows(result_df, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def checked_together(
    request, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Submit `check` for the `name` parameter of each selected test using the requesting fixture.

    Checks run concurrently because a single job on a tiny table leaves most cores idle.
    """
    fixture_name = request.fixturename
    fixture_param = getattr(request, "param", None)
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if fixture_name in item.fixturenames
        and item.callspec.params.get(fixture_name) == fixture_param
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {name: pool.submit(check, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


# Force small inputs through the large-table code paths: no broadcast joins, salted hot keys and
# groups split into multiple slices. The time zone has a DST transition in the data's date range.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}

# Allow AQE to coalesce shuffle partitions, as it would for a join with a small input.
SIXTEEN_TASKS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.shuffle.partitions": "16",
}
