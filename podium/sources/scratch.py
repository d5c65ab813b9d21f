"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from podium.session import is_local
from podium.sources import filesystem

_log = logging.getLogger(__name__)
_scratch_roots: dict[tuple[str, str], str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temporary_dfs: ContextVar[list[DataFrame]] = ContextVar("temporary")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="podium-"))
    return sc.getCheckpointDir()


def _generate_unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_folder(spark)}/podium/{prefix}-{uuid.uuid4().hex}"


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for use when no output path is specified."""
    path = _generate_unique_path(spark, prefix)
    _log.info("writing %s to %s", prefix, path)
    return path


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory that is deleted when the application exits."""
    cache_key = (spark.sparkContext.applicationId, get_shared_folder(spark))
    if cache_key not in _scratch_roots:
        root = _generate_unique_path(spark, "scratch")
        filesystem.make_folder(spark, root)
        filesystem.remove_on_exit(spark, root)
        _scratch_roots[cache_key] = root
    return f"{_scratch_roots[cache_key]}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back to avoid recomputation.

    The result survives executor loss, truncates the lineage and gives the optimizer accurate size
    statistics. Its files are kept until it is released or the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.partitionBy(*partition_by).parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    _temporary_dfs.get([]).append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that will not be read again; ignore others."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            filesystem.remove(df.sparkSession, path)


@contextmanager
def temporary_copies() -> Iterator[None]:
    """On exit, release all DataFrames that the current thread materialized inside the block."""
    materialized_dfs = []
    token = _temporary_dfs.set(materialized_dfs)
    try:
        yield
    finally:
        _temporary_dfs.reset(token)
        release(*materialized_dfs)


def materialize_and_measure(df: DataFrame, metric: Column) -> tuple[DataFrame, object]:
    """Materialize a DataFrame and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def iterate(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    num_iterations: int,
    checkpoint_interval: int = 4,
) -> DataFrame:
    """Apply `step` repeatedly, materializing every `checkpoint_interval` iterations and at the end.

    `step` must reference its input DataFrame only once.
    """
    materialized_dfs = []
    for iteration in range(1, num_iterations + 1):
        df = step(df)
        if iteration % checkpoint_interval == 0 or iteration == num_iterations:
            df = materialize(df)
            release(*materialized_dfs)
            materialized_dfs = [df]
    return df
