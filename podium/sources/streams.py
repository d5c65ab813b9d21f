"""Read Parquet tables as incremental streams that pick up data added since the last run."""

import math
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from podium.session import estimated_bytes, count_input_files, get_shuffle_partitions
from podium.sources import filesystem
from podium.sources.schemas import get_schema
from podium.sources.tables import table_path

# Process a backlog in at least this many micro-batches so that results appear early.
MIN_BATCHES = 3

_SMALLEST_PIECE = 128 * 2**10
_LARGEST_PIECE = 128 * 2**20


class Feed(NamedTuple):
    """A streaming source directory and the number of files to read per micro-batch."""

    path: str
    files_per_batch: int


def default_files_per_batch(spark: SparkSession) -> int:
    """Return a file count that keeps the cluster busy but is cheap to retry after a failure."""
    return 4 * get_shuffle_partitions(spark)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader for new files of any age; Spark's default skips those a week behind."""
    return spark.readStream.option("maxFileAge", "36500d")


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the existing and newly arriving Parquet files in a directory, oldest first."""
    max_files = files_per_batch or default_files_per_batch(spark)
    reader = file_stream_reader(spark).option("maxFilesPerTrigger", max_files)
    return reader.schema(schema).parquet(path).select(*schema.names)


def _choose_chunks_per_batch(df: DataFrame) -> int:
    """Choose one file per task, unless that would make the files too small or too large."""
    batch_bytes = estimated_bytes(df) / MIN_BATCHES
    num_chunks = min(
        get_shuffle_partitions(df.sparkSession), int(batch_bytes / _SMALLEST_PIECE)
    )
    return max(num_chunks, math.ceil(batch_bytes / _LARGEST_PIECE), 1)


def _append_new_chunks(source_df: DataFrame, version: str, staging_dir: str) -> None:
    """Append the rows of this source version that are not yet in `staging_dir`."""
    spark, new_df = source_df.sparkSession, source_df
    staged_paths = filesystem.glob(spark, f"{staging_dir}/cut=*")
    if staged_paths and staged_paths[-1].endswith(f"_{version}"):
        return
    if staged_paths:
        staged_df = spark.read.schema(source_df.schema).parquet(*staged_paths)
        if not staged_df.exceptAll(source_df).isEmpty():
            raise ValueError(
                f"the input no longer has all rows that went into {staging_dir}"
            )
        new_df = source_df.exceptAll(staged_df)
    temp_path = f"{staging_dir}/_drafts/{uuid.uuid4().hex}"
    new_df.repartition(MIN_BATCHES * _choose_chunks_per_batch(source_df)).write.parquet(
        temp_path
    )
    filesystem.rename(
        spark, temp_path, f"{staging_dir}/cut={len(staged_paths):08d}_{version}"
    )


def prepare_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    staging_dir: str,
    condition: Column | str = "true",
) -> Feed:
    """Prepare a Parquet table as a streaming source, including data added since the last run.

    A directory is streamed in place, regardless of its file count. Spark can neither split a single
    file across batches nor detect that it was rewritten, so its rows matching `condition` are
    written in chunks to the job's own `staging_dir`. Rows added to the file are appended there;
    rows removed from it raise an error.
    """
    df = spark.read.schema(schema).parquet(path)
    in_place_marker = f"{staging_dir}/_IN_PLACE"
    version = filesystem.get_file_version(spark, path)
    if version and filesystem.exists(spark, in_place_marker):
        raise ValueError(
            f"{path} was followed as a folder and cannot be resumed as a file"
        )
    if version or filesystem.count(spark, f"{staging_dir}/cut=*"):
        _append_new_chunks(
            df.filter(condition).select(*schema.names),
            version or uuid.uuid4().hex,
            staging_dir,
        )
        path = staging_dir
        df = spark.read.schema(schema).parquet(staging_dir)
    else:
        filesystem.make_folder(spark, in_place_marker)
    files_per_batch = max(count_input_files(df) // MIN_BATCHES, 1)
    return Feed(path, min(files_per_batch, default_files_per_batch(spark)))


def prepare_table_feed(
    spark: SparkSession,
    data_dir: str,
    name: str,
    output: str,
    condition: Column | str = "true",
) -> Feed:
    """Prepare an input table as a streaming source for the job that writes to `output`."""
    path = table_path(data_dir, name)
    staging_dir = f"{output}/input/{name}"
    return prepare_feed(spark, path, get_schema(name), staging_dir, condition)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, output: str
) -> DataFrame:
    """Stream an input table in several micro-batches for the job that writes to `output`."""
    feed = prepare_table_feed(spark, data_dir, name, output)
    return stream_folder(spark, feed.path, get_schema(name), feed.files_per_batch)


def split_by_arrival(df: DataFrame, num_loads: int) -> Iterator[DataFrame]:
    """Split `df` into consecutive `seq` ranges with roughly equal row counts."""
    quantiles = [i / num_loads for i in range(1, num_loads + 1)]
    upper_bounds = df.agg(percentile_approx("seq", quantiles)).first()[0] or []
    remaining_df = df
    for upper_bound in sorted(set(upper_bounds))[:-1]:
        yield remaining_df.filter(col("seq") <= upper_bound)
        remaining_df = df.filter(col("seq") > upper_bound)
    yield remaining_df
