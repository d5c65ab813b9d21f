"""Readers for the platform's archive of parsed but unvalidated records."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from podium.functions.records import COMPETITION, PROBLEM
from podium.sources.streams import stream_table
from podium.sources.tables import read_table


def union_submissions(practice: DataFrame, contests: DataFrame) -> DataFrame:
    """Union practice and contest submissions, adding a `kind` column to identify the source."""
    return practice.withColumn("kind", lit(PROBLEM)).unionByName(
        contests.withColumn("kind", lit(COMPETITION)), allowMissingColumns=True
    )


class Archive:
    """The three archived tables, loaded lazily as batch or streaming DataFrames."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Archive":
        """Load the archive from a directory of Parquet tables."""
        return cls(lambda name: read_table(spark, data_dir, name))

    @classmethod
    def stream(cls, spark: SparkSession, data_dir: str, output: str) -> "Archive":
        """Stream the archived tables in several micro-batches for the job writing to `output`."""
        return cls(lambda name: stream_table(spark, data_dir, name, output))

    @cached_property
    def practice(self) -> DataFrame:
        return self._open_table("practice_submissions")

    @cached_property
    def contests(self) -> DataFrame:
        return self._open_table("contest_submissions")

    @cached_property
    def posts(self) -> DataFrame:
        return self._open_table("solution_posts")

    @cached_property
    def submissions(self) -> DataFrame:
        return union_submissions(self.practice, self.contests)
